"""Count table scans in a job's physical plans."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tallyhouse.session import overridden_settings
from tests.plan_guard import ACTIONS, explain_plan


@contextmanager
def scans_of(spark, location):
    """Capture file scans whose paths match the ``location`` regex, from actions on any thread."""
    scans = []

    def wrap_action(action):
        def wrapper(df_or_writer, *args, **kwargs):
            df = (
                df_or_writer
                if isinstance(df_or_writer, DataFrame)
                else df_or_writer._df
            )
            scans.extend(
                re.findall(f"FileScan .*Location: .*{location}.*", explain_plan(df))
            )
            return action(df_or_writer, *args, **kwargs)

        return wrapper

    full_paths_config = overridden_settings(
        spark, {"spark.sql.maxMetadataStringLength": 10_000}
    )
    with full_paths_config, pytest.MonkeyPatch.context() as patch:
        for cls, method_names in ACTIONS.items():
            for name in method_names:
                patch.setattr(cls, name, wrap_action(getattr(cls, name)))
        yield scans
