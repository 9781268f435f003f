"""Erasing learners from everything that is stored, and what that changes.

Log, uploads, traces and marts form one release, so readers see all of them with the
learners or all without.  Earlier releases stay in storage until whoever runs the store
removes them; only then are the learners' data gone from the disks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitrace.plans.nightly import LOG_TABLE, RELEASE, mart_changes, write_marts
from lexitrace.plans.refresh import TRACES_TABLE
from lexitrace.sources.store import Release
from lexitrace.sources.uploads import split_fields, unquote

UPLOADS_TABLE = "log_lines"
COUNTED_TABLES = [LOG_TABLE, UPLOADS_TABLE, TRACES_TABLE]


def _is_listed(value: Column | str, user_ids: Sequence[str]) -> Column:
    return F.coalesce((F.col(value) if isinstance(value, str) else value).isin(*user_ids), F.lit(False))


def names_learner(user_ids: Sequence[str]) -> Column:
    """Whether an uploaded line, other than a header, has a field that is one of ``user_ids``.

    Lines that the loader refuses count too: somebody may correct and resend them.
    """
    return (F.col("line_no") != 1) & F.exists(split_fields(F.col("line")), lambda field: _is_listed(unquote(field), user_ids))


def erase_learners(before: Release, user_ids: Sequence[str], root: str | None = None) -> Release:
    """Publish the tables of ``before`` without the learners ``user_ids``.

    A learner's traces follow from that learner's practice alone, so those of all others
    are kept as they are; only the marts are computed again.
    """
    after = Release.begin(before.spark, RELEASE, root)
    after.write(LOG_TABLE, before.read(LOG_TABLE).where(~_is_listed("user_id", user_ids)))
    after.write(UPLOADS_TABLE, before.read(UPLOADS_TABLE).where(~names_learner(user_ids)))
    write_marts(after, after.write(TRACES_TABLE, before.read(TRACES_TABLE).where(~_is_listed("user_id", user_ids))))
    return after.publish()


def stored_changes(before: Release, after: Release) -> DataFrame:
    """Row counts of log, uploads and traces and every value of the marts in two releases."""
    changes = mart_changes(before, after).withColumnRenamed("mart", "table_name")
    for name in COUNTED_TABLES:
        old, new = (r.read(name).agg(F.count("*").cast("double").alias(f"{side}_value")) for r, side in ((before, "before"), (after, "after")))
        label = [F.lit(name).alias("table_name"), F.lit("").alias("group_key"), F.lit("rows").alias("measure")]
        changes = changes.unionByName(old.crossJoin(new).select(*label, "before_value", "after_value"))
    return changes
