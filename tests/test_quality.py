"""The declared column checks on clean lookups, and on lookups with planted defects."""

from __future__ import annotations

from lexitrace.jobs import audits
from lexitrace.operators.quality import accepted_values, not_null, unique
from lexitrace.plans.audits import DEFAULT_CHECKS, quality_report
from lexitrace.sources.tables import MODIFIERS_SCHEMA, PARTS_OF_SPEECH_SCHEMA, language_distances, languages

# Made-up lookup rows for the test.
MODIFIERS = [("sg", "number", "Singular"), ("pl", "number", "Plural"), ("past", "tense", "Past")]
PARTS = [("n", "POS", "Noun"), ("v", "POS", "Verb"), ("adj", "POS", "Adjective")]


def _report(spark, modifiers, parts):
    tables = {
        "lexeme_modifiers": spark.createDataFrame(modifiers, MODIFIERS_SCHEMA),
        "parts_of_speech": spark.createDataFrame(parts, PARTS_OF_SPEECH_SCHEMA),
        "languages": languages(spark),
        "language_distances": language_distances(spark),
    }
    return {(r.table_name, r.column_name, r.check_name): (r.failures, r.passed) for r in quality_report(tables).collect()}


def test_clean_lookups_fail_only_the_flag_uniqueness_checks(spark):
    report = _report(spark, MODIFIERS, PARTS)
    assert len(report) == len(DEFAULT_CHECKS) == 25
    failed = {k: v for k, v in report.items() if not v[1]}
    assert failed == {
        ("languages", "is_germanic", "unique"): (2, False),
        ("languages", "is_romance", "unique"): (2, False),
    }


def test_planted_defects_are_found(spark):
    modifiers = MODIFIERS + [("sg", "number", "Again"), (None, "tense", "Future"), (None, "tense", "Future")]
    parts = PARTS + [("x", "OTHER", "Unknown"), ("y", None, "Unknown")]
    report = _report(spark, modifiers, parts)
    assert report[("lexeme_modifiers", "modifier_code", "unique")] == (1, False)
    assert report[("lexeme_modifiers", "modifier_code", "not_null")] == (2, False)
    assert report[("parts_of_speech", "pos_category", "accepted_values")] == (1, False)
    assert report[("parts_of_speech", "pos_category", "not_null")] == (1, False)


def test_checks_return_the_rows_that_break_them(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), (None, 3), ("b ", 4)], "code string, count int")
    assert [r["count"] for r in not_null(df, "code").collect()] == [3, 3]
    assert sorted(r["count"] for r in unique(df, "code").collect()) == [1, 2]
    assert [r["count"] for r in accepted_values(df, "code", ["a", "b"]).collect()] == [4]


def test_failed_rows_explain_every_failure_of_the_report(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        rows = audits.failed_check_rows(spark, data_dir).collect()
        for check in audits.quality_report(spark, data_dir).collect():
            mine = [r for r in rows if (r.table_name, r.column_name, r.check_name) == tuple(check)[:3]]
            assert check.failures == len(mine if check.check_name == "not_null" else {r.value for r in mine})
            assert all(r.value in r.row_values for r in mine)
