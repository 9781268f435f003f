"""Fingerprints of documents that tell how alike two texts are.

One-permutation MinHash: every shingle of a text is hashed once, the top bits of
the hash choose one of ``BINS`` bins, and each bin keeps its least hash.  An empty
bin takes over the value of another one, which a hash of its own number and of the
attempt picks (optimal densification): two texts fill it alike as often as they
share shingles.  Of every value ``BITS`` low-order bits are stored.  Unrelated
values agree in them by chance, which the comparison takes off again.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


SHINGLE_WORDS = 5
BIN_BITS = 9
BINS = 1 << BIN_BITS
BITS = 4  # must divide 8
HASH_SEED = 42
# Bins that an empty bin asks for a value at once.
ATTEMPTS = 16
# Odd constant of 64-bit multiplicative hashing: 2 ** 64 over the golden ratio.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values whose low bits depend on all bits of the given ones."""
    values = (values ^ (values >> np.uint64(32))) * GOLDEN
    return values ^ (values >> np.uint64(29))


def shingle_hashes(text: bytes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash of every run of ``words`` words; of all words if there are fewer."""
    found = text.split()
    count = max(1, len(found) - words + 1) if found else 0
    return np.fromiter((xxhash.xxh64_intdigest(b" ".join(found[i : i + words]), HASH_SEED) for i in range(count)), "<u8", count)


@lru_cache(64)
def lenders(block: int) -> np.ndarray:
    """The bins that each bin asks in a block of attempts, one row a bin."""
    attempts = block * ATTEMPTS + np.arange(1, ATTEMPTS + 1, dtype="<u8")
    return (mixed(np.arange(BINS, dtype="<u8")[:, None] + attempts * np.uint64(BINS)) >> np.uint64(64 - BIN_BITS)).astype(np.int64)


def densified(hashes: np.ndarray) -> np.ndarray:
    """Least hash of each bin; empty bins borrow from filled ones.  ``hashes`` is not empty."""
    ordered = np.sort(hashes)
    bins = (ordered >> np.uint64(64 - BIN_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    values, filled = np.zeros(BINS, "<u8"), np.zeros(BINS, bool)
    values[bins[first]], filled[bins[first]] = ordered[first], True
    empty, block = np.flatnonzero(~filled), 0
    while len(empty):
        asked = lenders(block)[empty]
        lends = filled[asked]
        picked, found = asked[np.arange(len(empty)), lends.argmax(axis=1)], lends.any(axis=1)
        values[empty[found]] = values[picked[found]]
        empty, block = empty[~found], block + 1
    return values


def packed_fingerprint(text: bytes | None) -> bytes:
    """``BINS * BITS / 8`` bytes; none for a text without words."""
    hashes = shingle_hashes(text or b"")
    if not len(hashes):
        return b""
    # Mixed with the bin's number, one value that fills many bins gives each its own bits.
    values = mixed(densified(hashes) + np.arange(BINS, dtype="<u8") * GOLDEN)
    bits = (values[:, None] >> np.arange(BITS, dtype="<u8")) & np.uint64(1)
    return np.packbits(bits.astype(np.uint8)).tobytes()


def estimated_likeness(a: bytes | None, b: bytes | None) -> float | None:
    """Share of equal bins, less what chance adds."""
    if a is None or b is None:
        return None
    if a == b or not (a and b):
        return float(a == b)
    differing = np.unpackbits(np.frombuffer(a, np.uint8) ^ np.frombuffer(b, np.uint8)).reshape(BINS, BITS).any(axis=1)
    chance = 2.0**-BITS
    return max(0.0, (1 - differing.mean() - chance) / (1 - chance))


def fingerprint(text: Column) -> Column:
    """Fingerprint of a string column as bytes.

    Words end at ASCII white space and count as they are written.  Equal texts have
    equal fingerprints; null, empty and blank texts have no bytes.
    """

    @F.pandas_udf("binary")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([packed_fingerprint(t) for t in texts], dtype=object)

    return of(text.cast("binary"))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated share of the shingles of two texts that both have, from their fingerprints.

    0 to 1.  Two texts without words are alike, a text without words is unlike any
    other, and a missing fingerprint gives null.
    """

    @F.pandas_udf("double")
    def of(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([estimated_likeness(*pair) for pair in zip(x, y)], dtype="float64")

    return of(a, b)


def _range_ends(ids: DataFrame) -> np.ndarray:
    """Values of ``doc_id`` that cut the rows into about equal ranges, the largest one last.

    Their number and the rows of a range both grow with the square root of the table.
    """
    count, largest = ids.agg(F.count("*"), F.max("doc_id")).first()
    if not count:
        return np.zeros(0, np.int64)
    n = 4 * int(np.ceil(np.sqrt(count)))
    shares = ", ".join(f"{i / n}D" for i in range(1, n))
    cuts = ids.agg(F.expr(f"percentile_approx(doc_id, array({shares}), {max(10_000, 4 * n)})")).first()[0]
    return np.unique(np.array([*cuts, largest], np.int64))


def splice_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text, of the next one and of a splice of the two.

    ``docs`` has ``doc_id`` (an integer) and ``text``; other columns are not read.  The next
    document is that with the next smaller doc_id and after the last the first, so a
    single document follows itself.  In the splice the last third of a text's characters
    gives way to as many from the start of the next text, or to all it has.  A null
    text counts as empty and a null doc_id as the smallest.  Rows that share a doc_id
    follow one another in descending order of their texts.

    Rows are dealt by ranges of doc_id.  The last row of each range is dealt to the
    range above as well, whose smallest row it follows.

    Returns ``doc_id``, ``text``, ``spliced``, ``fingerprint``, ``spliced_fingerprint``
    and ``next_fingerprint``.
    """
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    ends = _range_ends(docs.select(rank.alias("doc_id")))

    @F.pandas_udf("array<int>")
    def ranges(ranks: pd.Series) -> pd.Series:
        own = np.searchsorted(ends, ranks)
        return pd.Series([[r, (r + 1) % len(ends)] if last else [r] for r, last in zip(own, ends[own] == ranks)], dtype=object)

    texts = docs.select("doc_id", rank.alias("rank"), F.coalesce("text", F.lit("")).alias("text"))
    dealt = texts.select("*", fingerprint(F.col("text")).alias("fingerprint"), F.posexplode(ranges("rank")).alias("guest", "range"))
    order = Window.partitionBy("range").orderBy("guest", F.desc("rank"), F.desc("text"))
    followed = dealt.select(
        "*", F.lead("text").over(order).alias("next_text"), F.lead("fingerprint").over(order).alias("next_fingerprint")
    ).where("guest = 0")
    kept = "length(text) - floor(length(text) / 3)"
    spliced = F.expr(f"concat(substring(text, 1, int({kept})), substring(next_text, 1, int(length(text) - ({kept}))))")
    return followed.withColumn("spliced", spliced).select(
        "doc_id", "text", "spliced", "fingerprint", fingerprint(F.col("spliced")).alias("spliced_fingerprint"), "next_fingerprint"
    )
