"""The nightly refresh: uploads go into the log, the traces and the marts in one step.

Log, refused upload lines, traces and marts form one release, so a run that stops at any
point leaves all of them as they were.  Every mart value is then listed as it was before
and after, which shows odd shifts before anybody builds on them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitrace.operators.staging import stage_practice_log
from lexitrace.operators.traces import learning_traces
from lexitrace.plans.marts import MARTS
from lexitrace.plans.refresh import MART_JOBS_AT_ONCE, TRACES_TABLE, merge_log_batches
from lexitrace.session import compute_once
from lexitrace.sources import uploads
from lexitrace.sources.store import Release

RELEASE = "practice_release"
LOG_TABLE = "practice_log"
REFUSED_TABLE = "refused_lines"

# Leading columns of a mart that name its group; one for the marts not listed.
GROUP_COLUMNS = {"historical_learning_rate": 2, "daily_analysis": 2, "hourly_analysis": 3}


def write_marts(release: Release, traces: DataFrame) -> None:
    """Write the marts of the stored ``traces``, several at a time."""
    with ThreadPoolExecutor(max_workers=MART_JOBS_AT_ONCE) as pool:
        list(pool.map(lambda name: release.write(name, MARTS[name](traces)), MARTS))


def publish_practice(
    log: DataFrame, languages: DataFrame, calendar: DataFrame, native: str = "en", root: str | None = None, **others: DataFrame
) -> Release:
    """Publish ``log`` with the traces and marts that follow from it, and ``others`` under their names."""
    release = Release.begin(log.sparkSession, RELEASE, root)
    for name, table in others.items():
        release.write(name, table)
    stored_log = release.write(LOG_TABLE, log)
    traces = release.write(TRACES_TABLE, learning_traces(stage_practice_log(stored_log, native), languages, calendar))
    write_marts(release, traces)
    return release.publish()


def _mart_values(release: Release, name: str) -> DataFrame:
    """``group_key``, ``measure`` and ``value`` of every cell of a stored mart."""
    mart = release.read(name)
    groups = GROUP_COLUMNS.get(name, 1)
    key = F.concat_ws("|", *[F.col(c).cast("string") for c in mart.columns[:groups]])
    cells = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in mart.columns[groups:]]
    return mart.select(key.alias("group_key"), F.explode(F.array(*cells)).alias("cell")).select("group_key", "cell.*")


def mart_changes(before: Release, after: Release) -> DataFrame:
    """Every value of every mart in two releases, side by side; null where a group is absent."""
    changes = []
    for name in MARTS:
        old, new = (_mart_values(r, name).withColumnRenamed("value", f"{side}_value") for r, side in ((before, "before"), (after, "after")))
        changes.append(old.join(new, ["group_key", "measure"], "full").select(
            F.lit(name).alias("mart"), "group_key", "measure", "before_value", "after_value"
        ))
    listed = changes[0]
    for more in changes[1:]:
        listed = listed.unionByName(more)
    return listed


def apply_uploads(before: Release, lines: DataFrame, languages: DataFrame, calendar: DataFrame, native: str = "en", root: str | None = None) -> Release:
    """Publish the log of ``before`` with the uploaded ``lines`` merged in, and all that follows from it."""
    # Parsing uploads is costly, and both the log and the refused lines need it.
    parsed = compute_once(uploads.parse_lines(lines))
    loaded, refused = uploads.typed_rows(parsed), uploads.quarantined(parsed)
    merged = merge_log_batches(before.read(LOG_TABLE), loaded)
    return publish_practice(merged, languages, calendar, native, root, **{REFUSED_TABLE: refused})
