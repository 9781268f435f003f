"""Parsing of word-form strings ``surface/lemma<pos><modifier>...``.

The parts are built-in string expressions (JVM-side).  Only Unicode NFC
normalisation needs Python: ``nfc`` is an Arrow-batched pandas UDF, and
callers apply it to distinct, pre-aggregated strings rather than to raw rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TAG_PATTERN = r"<([^>]*)>"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _slash(s: Column) -> Column:
    return F.instr(s, "/")


def surface(s: Column | str) -> Column:
    """Text before the first '/'; NULL without a '/'."""
    s = _c(s)
    return F.when(_slash(s) > 0, F.substring_index(s, "/", 1))


def after_slash(s: Column | str) -> Column:
    """Text after the first '/' (lemma and tags); NULL without a '/'."""
    s = _c(s)
    return F.when(_slash(s) > 0, s.substr(_slash(s) + 1, F.length(s)))


def lemma(s: Column | str) -> Column:
    """The lemma: text after the first '/' up to the first '<'."""
    return F.substring_index(after_slash(s), "<", 1)


def tags(s: Column | str) -> Column:
    """All tags in order (texts between '<' and the next '>' after the '/'); empty if none."""
    return F.coalesce(
        F.regexp_extract_all(after_slash(s), F.lit(TAG_PATTERN), 1), F.array().cast("array<string>")
    )


def pos_code(s: Column | str) -> Column:
    """The first tag, the part of speech; NULL if there is none."""
    return F.try_element_at(tags(s), F.lit(1))


def modifier_codes(s: Column | str) -> Column:
    """The tags after the first, in order, repeats kept."""
    return F.filter(tags(s), lambda _, i: i > 0)


@F.pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC normalisation, so composed and decomposed spellings compare equal."""
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)
