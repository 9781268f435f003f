"""Grammar views: parsed word forms, the lexeme dimension and accuracy by grammar.

Word-form strings repeat across many practices, so every view first reduces
the rows to one per distinct string (with summed counters), then parses,
normalises and joins lookups on that much smaller table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitrace.functions import lexeme as lx
from lexitrace.operators.aggregates import pooled_ratio
from lexitrace.operators.joins import small_side
from lexitrace.operators.traces import LEARNING_TRACES_SQL

LANGUAGE = "learning_language_name"
SEEN = "session_times_seen_word"
CORRECT = "session_times_correct_word"


def parse_lexeme_strings(log: DataFrame) -> DataFrame:
    """One row per distinct word-form string with its surface, lemma, part of speech and modifiers."""
    strings = log.select("lexeme_string").where(F.col("lexeme_string").isNotNull()).distinct()
    return strings.select(
        "lexeme_string",
        lx.surface("lexeme_string").alias("surface"),
        lx.lemma("lexeme_string").alias("lemma"),
        lx.pos_code("lexeme_string").alias("pos_code"),
        lx.modifier_codes("lexeme_string").alias("modifier_codes"),
    )


def _most_frequent(df: DataFrame, key: str, value: Column, count: str, out: str) -> DataFrame:
    """Per ``key``, the non-null ``value`` with the largest sum of ``count``, ties to the smallest value."""
    counted = df.select(key, value.alias(out), count).groupBy(key, out).agg(F.sum(count).alias(count))
    # No filter on nulls: it would reach the log, which then had to be read once more.
    best = F.min(F.when(F.col(out).isNotNull(), F.struct((-F.col(count)).alias("rank"), out)))
    return counted.groupBy(key).agg(best[out].alias(out))


def lexeme_dimension(log: DataFrame, parts_of_speech: DataFrame) -> DataFrame:
    """One row per word form: language, NFC string, lemma, part of speech and its description.

    The log is reduced once, to distinct combinations of word, language and string;
    all else is counted from those.
    """
    forms = (
        log.where(F.col("lexeme_id").isNotNull())
        .groupBy("lexeme_id", "learning_language", "lexeme_string")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    totals = forms.groupBy("lexeme_id").agg(F.sum("_n").alias("practices"), F.count_distinct("lexeme_string").alias("spellings"))
    language = _most_frequent(forms, "lexeme_id", F.col("learning_language"), "_n", "learning_language")
    by_string = forms.groupBy("lexeme_id", "lexeme_string").agg(F.sum("_n").alias("_n"))
    spelling = _most_frequent(by_string, "lexeme_id", lx.nfc("lexeme_string"), "_n", "lexeme_string")
    details = small_side(
        parts_of_speech.where(F.col("pos_code").isNotNull())
        .groupBy("pos_code")
        .agg(F.min("pos_detail").alias("part_of_speech_description"))
    )
    dim = (
        totals.join(language, "lexeme_id", "left")
        .join(spelling, "lexeme_id", "left")
        .withColumn("lemma", lx.lemma("lexeme_string"))
        .withColumn("pos_code", lx.pos_code("lexeme_string"))
        .join(details, "pos_code", "left")
    )
    return dim.select(
        "lexeme_id",
        "learning_language",
        "lexeme_string",
        "lemma",
        "pos_code",
        "part_of_speech_description",
        "practices",
        "spellings",
    )


def _per_string(traces: DataFrame, *extra_keys: str) -> DataFrame:
    """Traces reduced to one row per (language, string, extra keys) with summed counters."""
    return traces.groupBy(LANGUAGE, "lexeme_string", *extra_keys).agg(
        F.count(F.lit(1)).alias("practices"),
        F.sum(SEEN).alias("seen"),
        F.sum(CORRECT).alias("correct"),
        F.sum("history_learning_rate").alias("_hist_sum"),
        F.count("history_learning_rate").alias("_hist_n"),
    )


def _accuracy_of_sums():
    return F.try_divide(F.col("correct").cast("double"), F.col("seen").cast("double"))


def part_of_speech_accuracy(traces: DataFrame, parts_of_speech: DataFrame) -> DataFrame:
    """Volume, accuracy and lifetime accuracy by part of speech and learning language."""
    per_pos = (
        _per_string(traces)
        .withColumn("pos_code", lx.pos_code("lexeme_string"))
        .groupBy(LANGUAGE, "pos_code")
        .agg(
            F.sum("practices").alias("practices"),
            F.sum("seen").alias("seen"),
            F.sum("correct").alias("correct"),
            F.try_divide(F.sum("_hist_sum"), F.sum("_hist_n").cast("double")).alias("mean_history_rate"),
        )
    )
    categories = small_side(
        parts_of_speech.where(F.col("pos_code").isNotNull())
        .groupBy("pos_code")
        .agg(F.min("pos_category").alias("part_of_speech_category"))
    )
    return per_pos.join(categories, "pos_code", "left").select(
        LANGUAGE,
        "pos_code",
        "part_of_speech_category",
        "practices",
        "seen",
        "correct",
        _accuracy_of_sums().alias("accuracy"),
        "mean_history_rate",
    )


def modifier_accuracy(traces: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Volume and accuracy per modifier category and language; a practice counts
    once per distinct category among its word form's modifier tags."""
    per_string = _per_string(traces)
    tags = per_string.select("*", F.explode(lx.modifier_codes("lexeme_string")).alias("modifier_code"))
    categories = small_side(
        modifiers.where(F.col("modifier_code").isNotNull())
        .groupBy("modifier_code")
        .agg(F.min("modifier_category").alias("modifier_category"))
    )
    counters = [F.max(c).alias(c) for c in ("practices", "seen", "correct")]  # equal for all tags of a string
    once = tags.join(categories, "modifier_code", "left").groupBy(LANGUAGE, "lexeme_string", "modifier_category").agg(*counters)
    return once.groupBy(LANGUAGE, "modifier_category").agg(
        F.sum("practices").alias("practices"),
        F.sum("seen").alias("seen"),
        F.sum("correct").alias("correct"),
        pooled_ratio("correct", "seen").alias("accuracy"),
    )


def lemma_accuracy(traces: DataFrame) -> DataFrame:
    """Accuracy per dictionary word (NFC lemma) across its inflected forms, per language."""
    per_form = _per_string(traces, "lexeme_id").withColumn("_lemma", lx.lemma("lexeme_string"))
    lemmas = per_form.groupBy(LANGUAGE, "_lemma", "lexeme_id").agg(
        F.sum("practices").alias("practices"), F.sum("seen").alias("seen"), F.sum("correct").alias("correct")
    )
    normalised = lemmas.withColumn("lemma", lx.nfc("_lemma"))
    return normalised.groupBy(LANGUAGE, "lemma").agg(
        F.count_distinct("lexeme_id").alias("forms"),
        F.sum("practices").alias("practices"),
        F.sum("seen").alias("seen"),
        F.sum("correct").alias("correct"),
        pooled_ratio("correct", "seen").alias("accuracy"),
    )


def unknown_lexeme_tags(log: DataFrame, parts_of_speech: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Tags that neither lookup explains, with the rows and words holding them."""
    per_string = log.groupBy("lexeme_string", "lexeme_id").agg(F.count(F.lit(1)).alias("_n"))
    all_tags = lx.tags("lexeme_string")
    roles = per_string.select(
        "lexeme_id",
        "_n",
        F.explode(
            F.array_union(
                F.transform(F.slice(all_tags, 1, 1), lambda t: F.struct(F.lit("pos").alias("tag_role"), t.alias("tag"))),
                F.array_distinct(
                    F.transform(lx.modifier_codes("lexeme_string"),
                                lambda t: F.struct(F.lit("modifier").alias("tag_role"), t.alias("tag")))
                ),
            )
        ).alias("t"),
    ).select("lexeme_id", "_n", "t.tag_role", "t.tag")
    known = small_side(
        parts_of_speech.where(F.col("pos_code").isNotNull())
        .select(F.lit("pos").alias("tag_role"), F.col("pos_code").alias("tag"))
        .unionByName(
            modifiers.where(F.col("modifier_code").isNotNull()).select(
                F.lit("modifier").alias("tag_role"), F.col("modifier_code").alias("tag")
            )
        )
        .distinct()
    )
    unknown = roles.join(known, ["tag_role", "tag"], "left_anti")
    return unknown.groupBy("tag_role", "tag").agg(
        F.sum("_n").alias("rows"), F.count_distinct("lexeme_id").alias("lexemes")
    )


def unicode_spelling_variants(log: DataFrame) -> DataFrame:
    """Word forms spelled in more than one way under one id, and whether only Unicode form differs."""
    per_spelling = (
        log.where(F.col("lexeme_id").isNotNull() & F.col("lexeme_string").isNotNull())
        .groupBy("lexeme_id", "lexeme_string")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_lexeme = per_spelling.groupBy("lexeme_id").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("_n").alias("rows")
    )
    variants = per_lexeme.where(F.col("spellings") >= 2)
    normalised = per_spelling.join(variants.select("lexeme_id"), "lexeme_id", "left_semi").withColumn(
        "_nfc", lx.nfc("lexeme_string")
    )
    nfc_stats = normalised.groupBy("lexeme_id").agg(
        F.count_distinct("_nfc").alias("nfc_spellings"), F.min("_nfc").alias("nfc_string")
    )
    return variants.join(nfc_stats, "lexeme_id").select(
        "lexeme_id", "spellings", "nfc_spellings", "rows", "nfc_string"
    )


# DuckDB SQL of the grammar views, used to check them.
_REST = "CASE WHEN strpos(lexeme_string, '/') > 0 THEN substr(lexeme_string, strpos(lexeme_string, '/') + 1) END"
_TAGS = f"coalesce(regexp_extract_all({_REST}, '<([^>]*)>', 1), [])"
_SURFACE = "CASE WHEN strpos(lexeme_string, '/') > 0 THEN split_part(lexeme_string, '/', 1) END"
_LEMMA = f"split_part({_REST}, '<', 1)"
_POS = f"{_TAGS}[1]"
_MODS = f"{_TAGS}[2:]"

PARSE_LEXEME_STRINGS_SQL = f"""
SELECT lexeme_string, {_SURFACE} AS surface, {_LEMMA} AS lemma, {_POS} AS pos_code, {_MODS} AS modifier_codes
FROM (SELECT DISTINCT lexeme_string FROM practice_log WHERE lexeme_string IS NOT NULL)"""

LEXEME_DIMENSION_SQL = f"""
WITH r AS (SELECT * FROM practice_log WHERE lexeme_id IS NOT NULL),
t AS (SELECT lexeme_id, count(*) AS practices, count(DISTINCT lexeme_string) AS spellings FROM r GROUP BY 1),
l AS (SELECT lexeme_id, learning_language, row_number() OVER (PARTITION BY lexeme_id ORDER BY count(*) DESC, learning_language) AS k
      FROM r WHERE learning_language IS NOT NULL GROUP BY 1, 2),
s AS (SELECT lexeme_id, nfc_normalize(lexeme_string) AS lexeme_string,
             row_number() OVER (PARTITION BY lexeme_id ORDER BY count(*) DESC, nfc_normalize(lexeme_string)) AS k
      FROM r WHERE lexeme_string IS NOT NULL GROUP BY 1, 2),
p AS (SELECT pos_code, min(pos_detail) AS part_of_speech_description FROM parts_of_speech
      WHERE pos_code IS NOT NULL GROUP BY 1),
d AS (SELECT t.lexeme_id, l.learning_language, s.lexeme_string, t.practices, t.spellings
      FROM t LEFT JOIN l ON l.lexeme_id = t.lexeme_id AND l.k = 1
             LEFT JOIN s ON s.lexeme_id = t.lexeme_id AND s.k = 1)
SELECT d.lexeme_id, d.learning_language, d.lexeme_string, {_LEMMA} AS lemma, {_POS} AS pos_code,
    p.part_of_speech_description, d.practices, d.spellings
FROM d LEFT JOIN p ON p.pos_code = {_POS}"""

_T = f"WITH traces AS ({LEARNING_TRACES_SQL})"

PART_OF_SPEECH_ACCURACY_SQL = f"""{_T},
a AS (SELECT learning_language_name, {_POS} AS pos_code, count(*) AS practices,
             CAST(sum(session_times_seen_word) AS BIGINT) AS seen,
             CAST(sum(session_times_correct_word) AS BIGINT) AS correct,
             sum(session_times_correct_word) / NULLIF(sum(session_times_seen_word), 0) AS accuracy,
             avg(history_learning_rate) AS mean_history_rate
      FROM traces GROUP BY 1, 2),
c AS (SELECT pos_code, min(pos_category) AS part_of_speech_category FROM parts_of_speech
      WHERE pos_code IS NOT NULL GROUP BY 1)
SELECT a.learning_language_name, a.pos_code, c.part_of_speech_category, a.practices, a.seen, a.correct,
    a.accuracy, a.mean_history_rate
FROM a LEFT JOIN c ON c.pos_code = a.pos_code"""

MODIFIER_ACCURACY_SQL = f"""{_T},
n AS (SELECT row_number() OVER () AS rid, * FROM traces),
m AS (SELECT modifier_code, min(modifier_category) AS modifier_category FROM lexeme_modifiers
      WHERE modifier_code IS NOT NULL GROUP BY 1),
x AS (SELECT DISTINCT n.rid, m.modifier_category
      FROM (SELECT rid, unnest({_MODS}) AS code FROM n) AS e JOIN n USING (rid)
      LEFT JOIN m ON m.modifier_code = e.code)
SELECT n.learning_language_name, x.modifier_category, count(*) AS practices,
    CAST(sum(session_times_seen_word) AS BIGINT) AS seen,
    CAST(sum(session_times_correct_word) AS BIGINT) AS correct,
    sum(session_times_correct_word) / NULLIF(sum(session_times_seen_word), 0) AS accuracy
FROM x JOIN n USING (rid) GROUP BY 1, 2"""

LEMMA_ACCURACY_SQL = f"""{_T}
SELECT learning_language_name, nfc_normalize({_LEMMA}) AS lemma, count(DISTINCT lexeme_id) AS forms,
    count(*) AS practices, CAST(sum(session_times_seen_word) AS BIGINT) AS seen,
    CAST(sum(session_times_correct_word) AS BIGINT) AS correct,
    sum(session_times_correct_word) / NULLIF(sum(session_times_seen_word), 0) AS accuracy
FROM traces GROUP BY 1, 2"""

UNKNOWN_LEXEME_TAGS_SQL = f"""
WITH n AS (SELECT row_number() OVER () AS rid, * FROM practice_log),
e AS (SELECT DISTINCT rid, 'pos' AS tag_role, {_POS} AS tag FROM n WHERE {_POS} IS NOT NULL
      UNION SELECT DISTINCT rid, 'modifier', unnest({_MODS}) FROM n)
SELECT e.tag_role, e.tag, count(*) AS rows, count(DISTINCT n.lexeme_id) AS lexemes
FROM e JOIN n USING (rid)
WHERE NOT (e.tag_role = 'pos' AND e.tag IN (SELECT pos_code FROM parts_of_speech WHERE pos_code IS NOT NULL))
  AND NOT (e.tag_role = 'modifier' AND e.tag IN (SELECT modifier_code FROM lexeme_modifiers WHERE modifier_code IS NOT NULL))
GROUP BY 1, 2"""

UNICODE_SPELLING_VARIANTS_SQL = """
WITH r AS (SELECT * FROM practice_log WHERE lexeme_id IS NOT NULL AND lexeme_string IS NOT NULL)
SELECT lexeme_id, count(DISTINCT lexeme_string) AS spellings,
    count(DISTINCT nfc_normalize(lexeme_string)) AS nfc_spellings, count(*) AS rows,
    min(nfc_normalize(lexeme_string)) AS nfc_string
FROM r GROUP BY 1 HAVING count(DISTINCT lexeme_string) >= 2"""
