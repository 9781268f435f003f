"""Running totals over ranges against a plain loop; all rows are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from lexitrace.operators.running import positions, running_totals

SCHEMA = "lang string, at int, n long, size string"


def test_totals_and_positions_equal_a_plain_loop(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["de", "de", "de", "fr", None]), at, rng.choice([None, 1, 5]), "kept") for at in range(500)]
    rows.append(("fr", None, 7, None))
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = {(r.lang, r.at): r for r in running_totals(df, ["lang"], ["at"], {"sum": F.col("n")}).collect()}
    assert len(found) == len(rows)
    for lang in ("de", "fr", None):
        group = sorted((r for r in rows if r[0] == lang), key=lambda r: (r[1] is not None, r[1] or 0))
        total = 0
        for row in group:
            total += row[2] or 0
            assert found[lang, row[1]]["sum"] == total
            assert found[lang, row[1]].sum_all == sum(r[2] or 0 for r in group)
    placed = positions(df.drop("size"), [], ["lang", "at"])
    ordered = sorted((r[0] or "", r[1] is not None, r[1] or 0) for r in rows)
    assert {(r.lang or "", r.at is not None, r.at or 0): r.position for r in placed.collect()} == {k: i for i, k in enumerate(ordered)}
    assert placed.select("size").distinct().collect()[0][0] == len(rows)


def test_empty_table_gives_no_rows(spark):
    assert positions(spark.createDataFrame([], SCHEMA).drop("size"), ["lang"], ["at"]).count() == 0
