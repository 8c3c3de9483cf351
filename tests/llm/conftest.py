import pytest

from tallyhouse.session import overridden_settings

# The inputs here are tiny, so whole-stage codegen costs more than it saves. Small Arrow batches
# exercise batch boundaries in every task.
SMALL_INPUT_SETTINGS = {
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.leafNodeDefaultParallelism": 2,
    "spark.sql.codegen.wholeStage": False,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 200,
}


@pytest.fixture(scope="module", autouse=True)
def small_inputs(spark):
    with overridden_settings(spark, SMALL_INPUT_SETTINGS):
        yield
