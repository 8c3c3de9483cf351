import numpy as np

from tallyhouse.llm.tiles import Tiling
from tests.support import assert_same_rows


def test_compares_each_pair_once_unless_both_are_core_or_both_are_isolated(spark):
    members_df = spark.range(60).selectExpr(
        "id", "0 bucket", "id % 2 item", "1 load", "1L copies"
    )
    tiling = Tiling.of(
        members_df, lambda a, b: a == b, 4, centrality="-id", aloof="id % 3 = 0"
    )
    result_df = tiling.compare(
        lambda _, left, right: np.ones((len(left), len(right)), bool)
    )

    def should_compare(a, b):
        return a != b and not a % 2 == b % 2 == 0 and not a % 3 == b % 3 == 0

    expected = [(a, sum(should_compare(a, b) for b in range(60))) for a in range(60)]
    assert_same_rows(result_df.groupBy("id").sum("n_links"), expected)
