"""Refresh jobs: repeatable, resumable after a stop, and incremental updates equal rebuilds."""

from __future__ import annotations

import pytest
from lexitrace.jobs.common import source
from lexitrace.sources.store import latest_commit, read_table, write_table


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


class _Stop(Exception):
    pass


def test_store_replaces_in_full_and_hides_uncommitted(spark, store_root):
    first = spark.range(5).withColumnRenamed("id", "x")
    write_table(first, "t", store_root)
    write_table(spark.range(3).withColumnRenamed("id", "x"), "t", store_root)
    assert read_table(spark, "t", store_root).count() == 3
    # A writer that dies before its commit record leaves a folder nobody reads.
    spark.range(100).write.parquet(f"{store_root}/t/data-000003-unfinished")
    assert read_table(spark, "t", store_root).count() == 3
    assert latest_commit(spark, "missing", store_root) is None
