"""Detect physical plans that do not scale on a cluster."""

import re
from contextlib import contextmanager
from contextvars import ContextVar

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

UNSCALABLE_PLAN_PATTERN = re.compile(
    r"NestedLoop|Cartesian|BatchEvalPython|Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition"
)
ACTIONS = {
    DataFrame: ("collect", "count", "isEmpty", "checkpoint", "toArrow"),
    DataFrameWriter: ("parquet", "csv", "jdbc", "save"),
}
# Planning every query twice is slow, so a job whose plans are checked on other data can opt out.
watched_elsewhere = ContextVar("watched_elsewhere", default=False)


def explain_plan(df, mode="simple"):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


@contextmanager
def watching_plans():
    """Capture unscalable plans from actions on any thread, including intermediate queries."""
    unscalable_plans = []

    def wrap_action(action):
        def wrapper(df_or_writer, *args, **kwargs):
            df = (
                df_or_writer
                if isinstance(df_or_writer, DataFrame)
                else df_or_writer._df
            )
            if not watched_elsewhere.get() and UNSCALABLE_PLAN_PATTERN.search(
                plan := explain_plan(df)
            ):
                unscalable_plans.append(plan)
            return action(df_or_writer, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for cls, method_names in ACTIONS.items():
            for name in method_names:
                patch.setattr(cls, name, wrap_action(getattr(cls, name)))
        yield unscalable_plans
