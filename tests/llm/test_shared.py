"""Written intermediates."""

from __future__ import annotations

import time

from workpulse.llm.shared import SHUFFLE_CLEANUP, stored


def shuffle_files(spark) -> set[str]:
    """Names of the shuffle files that the session holds on disk."""
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in names if name.startswith("shuffle_")}


def test_written_rows_leave_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "false")
    try:
        rows = stored(spark.range(1000).repartition(5, "id"), "rows")
        assert spark.conf.get(SHUFFLE_CLEANUP) == "false"
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, setting)
    for _ in range(50):
        if shuffle_files(spark) <= before:
            break
        time.sleep(0.1)
    assert shuffle_files(spark) <= before and rows.count() == 1000
