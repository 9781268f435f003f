"""The nightly refresh: all tables change together, and the same uploads change nothing twice."""

from __future__ import annotations

import pytest
from lexitrace.jobs.common import source
from lexitrace.operators.quality import deduplicate
from lexitrace.plans import nightly
from lexitrace.sources.calendar import date_dimension
from lexitrace.sources.store import Release


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return source(spark, small_dir, "log_lines"), source(spark, small_dir, "languages"), date_dimension(spark)


@pytest.fixture(scope="module")
def releases(spark, small_dir, tables, scratch):
    lines, languages, calendar = tables
    root = f"{scratch}/nightly"
    before = nightly.publish_practice(deduplicate(source(spark, small_dir, "practice_log")), languages, calendar, root=root)
    return root, before, nightly.apply_uploads(before, lines, languages, calendar, root=root)


def test_the_same_uploads_change_nothing_again(releases, tables):
    root, _, after = releases
    lines, languages, calendar = tables
    again = nightly.apply_uploads(after, lines, languages, calendar, root=root)
    for r in nightly.mart_changes(after, again).collect():
        assert r.after_value == (None if r.before_value is None else pytest.approx(r.before_value, rel=1e-9))


@pytest.mark.parametrize("stop_at", [nightly.LOG_TABLE, nightly.TRACES_TABLE, "hourly_analysis"])
def test_a_stop_leaves_all_tables_of_the_last_release(spark, releases, tables, monkeypatch, stop_at):
    root, _, _ = releases
    lines, languages, calendar = tables
    current = Release.current(spark, nightly.RELEASE, root)
    write = Release.write

    def stopping(release, table, df):
        if table == stop_at:
            raise InterruptedError(table)
        return write(release, table, df)

    monkeypatch.setattr(Release, "write", stopping)
    with pytest.raises(InterruptedError):
        nightly.apply_uploads(current, lines.limit(50), languages, calendar, root=root)
    assert Release.current(spark, nightly.RELEASE, root) == current
