"""Erasing learners leaves no trace of them, and nothing else changes."""

from __future__ import annotations

import pytest

from lexitrace.jobs.common import source
from lexitrace.plans import erasure, nightly
from lexitrace.sources.calendar import date_dimension

SHARED = "u:Qb7"


@pytest.fixture(scope="module")
def before(spark, odd_dir, scratch):
    log, lines = source(spark, odd_dir, "practice_log"), source(spark, odd_dir, "log_lines")
    return nightly.publish_practice(log, source(spark, odd_dir, "languages"), date_dimension(spark), root=f"{scratch}/erasure", log_lines=lines)


def test_upload_lines_that_name_a_learner(spark):
    # Made-up lines: a header, plain and quoted ids, an id inside other text, and odd lines.
    lines = ["u:1,user_id", "0.5,u:1,x", '"u:1"', 'a,"b,u:1"', "u:12", "", "u:1 ,", ",,u:1"]
    frame = spark.createDataFrame(list(enumerate(lines, 1)), "line_no long, line string")
    named = frame.where(erasure.names_learner(["u:1"])).collect()
    assert [r.line_no for r in named] == [2, 3, 8]
