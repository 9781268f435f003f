"""Alignment of two tokenizers' tokens over the same texts.

Both token sequences of a text cover the same bytes.  Where a token of each ends at
the same byte, the text falls into groups: the shortest stretches that whole tokens
of both cover.  The common ends are found by a galloping search: from where each end
of the shorter list would lie in the longer one, the window doubles until it holds
the end, and halves again until it is found.  The ranks of two neighbouring common
ends then say which tokens lie between them.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitrace.llm.components import materialise
from lexitrace.session import checkpoint_root, new_run_id

# How byte-level models cut texts before they merge bytes: contractions, letters,
# digits, other characters, and white space.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The fast library's pattern search fails on longer runs of white space.
LONG_GAP = re.compile(r"\s{10000}")
# Pairs that make up at least this part of all links go to every task; there cannot be more of them.
COMMON_PAIRS = 200_000

# Every so many ends of a list are searched before the others.
STRIDE = 32
# Texts whose tokens a task holds together.
TEXTS_AT_ONCE = 200
# Bits of a token id, so that two ids and the number of a text fit in 64.
ID_BITS = 24
MAX_ID = (1 << ID_BITS) - 1
NO_TOKENS = np.zeros(0, np.int32)

PAIR = ["a", "b"]
COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"]


class ByteLevelTokenizer:
    """A byte-level BPE model of the tokenizers library; a text begins with a space."""

    def __init__(self, content: bytes) -> None:
        self.content = content
        # Printable bytes stand for themselves, the others for the characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        model = json.loads(content)
        special = {token["content"] for token in model["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for piece, i in ranks.items():
            self.pieces[i] = piece
        self.sizes = np.fromiter(map(len, self.pieces), np.int64)

    @cached_property
    def library(self) -> tokenizers.Tokenizer:
        library = tokenizers.Tokenizer.from_str(self.content.decode())
        library.encode_special_tokens = True
        return library

    def encode(self, text: str) -> np.ndarray:
        """Ids of a space and the text, which a byte-level model always gives back."""
        if LONG_GAP.search(text):
            return np.array(self.library.encode(" " + text, add_special_tokens=False).ids, np.int32)
        return self.fast.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int32)


class PieceTokenizer:
    """A SentencePiece model, which puts a space before each text itself."""

    def __init__(self, content: bytes) -> None:
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = map(lib.id_to_piece, range(lib.vocab_size()))
        self.pieces = [
            bytes([int(piece[3:5], 16)]) if lib.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)
        ]
        self.sizes = np.fromiter(map(len, self.pieces), np.int64)

    def encode(self, text: str) -> np.ndarray | None:
        """Ids of the text; none if the model changes it."""
        ids = self.library.encode(text)
        same = b"".join(map(self.pieces.__getitem__, ids)) == b" " + text.encode()
        return np.array(ids, np.int32) if same else None


Tokenizer = ByteLevelTokenizer | PieceTokenizer


@lru_cache(4)
def load_tokenizer(kind: str, content: bytes) -> Tokenizer:
    return {".json": ByteLevelTokenizer, ".model": PieceTokenizer}[kind](content)


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks in ``a`` and in ``b`` of the values that both hold; both rise strictly."""
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    if not len(a):
        return np.zeros(0, int), np.zeros(0, int)
    last = len(b) - 1
    guess = np.arange(len(a)) * len(b) // len(a)
    if len(a) > STRIDE:
        # Every few ends are searched first; between them the others are near a straight line.
        anchors = np.append(np.arange(0, len(a) - 1, STRIDE), len(a) - 1)
        guess = np.interp(np.arange(len(a)), anchors, gallop(a[anchors], b, guess[anchors])).astype(int)
    ranks = np.minimum(gallop(a, b, guess), last)
    found = np.flatnonzero(b[ranks] == a)
    return found, ranks[found]


def gallop(values: np.ndarray, b: np.ndarray, guess: np.ndarray) -> np.ndarray:
    """Rank in ``b`` of the first value that is not less than each of ``values``, or the last rank."""
    last, width = len(b) - 1, 1
    low = high = guess
    while (early := (b[low] >= values) & (low > 0)).any() | (late := (b[high] < values) & (high < last)).any():
        low = np.where(early, np.maximum(guess - width, 0), low)
        high = np.where(late, np.minimum(guess + width, last), high)
        width *= 2
    while (low < high).any():
        middle = (low + high) >> 1
        less = b[middle] < values
        low, high = np.where(less, np.minimum(middle + 1, high), low), np.where(less, high, middle)
    return low


def _lists(sizes: Sequence[int], values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), values)


def _aligned_batch(ids: pa.Array, texts: pa.Array, a: Tokenizer, b: Tokenizer) -> pa.RecordBatch:
    """The columns of ``align_documents`` for a few texts, which are aligned as one."""
    encoded = []
    for text in texts:
        both = [t.encode(text.as_py()) if text.as_py() else NO_TOKENS for t in (a, b)]
        encoded.append((NO_TOKENS, NO_TOKENS) if any(i is None for i in both) else both)
    lengths = [np.array(list(map(len, side)), np.int64) for side in zip(*encoded)]
    tokens = [np.concatenate(side) for side in zip(*encoded)]
    # Both sides of a text have the same bytes, so no group reaches over its end.
    cuts = common_ends(np.cumsum(a.sizes[tokens[0]]), np.cumsum(b.sizes[tokens[1]]))
    text_of = np.searchsorted(np.cumsum(lengths[0]), cuts[0], side="right")
    n_groups = np.bincount(text_of, minlength=len(texts))
    listed = [
        pc.binary_join(_lists(np.diff(at, prepend=-1), pa.array(side).cast("string")), ",") for side, at in zip(tokens, cuts)
    ]
    groups = pc.binary_join(_lists(n_groups, pc.binary_join_element_wise(*listed, "|")), ";")
    last_a, last_b = (side[at].astype(np.int64) for side, at in zip(tokens, cuts))
    pairs, counts = np.unique(text_of << 2 * ID_BITS | last_a << ID_BITS | last_b, return_counts=True)
    fields = [(pairs >> ID_BITS) & MAX_ID, pairs & MAX_ID, counts]
    links = pa.StructArray.from_arrays([pa.array(v.astype(np.int32)) for v in fields], ["a", "b", "n"])
    n_links = np.bincount(pairs >> 2 * ID_BITS, minlength=len(texts))
    return pa.RecordBatch.from_arrays([ids, *map(pa.array, (*lengths, n_groups)), groups, _lists(n_links, links)], COLUMNS)


def align_documents(docs: DataFrame, file_a: str, file_b: str) -> DataFrame:
    """How two tokenizers cut every row of ``docs`` (``doc_id``, ``text``).

    A group is a shortest run of tokens of both that cover the same bytes of a space and
    the text, and a link the two tokens at its end.  Returns ``doc_id``; the numbers of
    tokens and groups ``n_a``, ``n_b`` and ``n_groups``; ``groups``, the token ids as text like
    ``a1,a2|b1;a3|b2,b3``; and ``links``, each linked pair of ids ``a`` and ``b`` with how often
    (``n``) the text links them.  A null or empty text has no tokens, nor has one that a
    tokenizer does not give back byte by byte.

    The files are byte-level BPE models (``.json``) or SentencePiece models (``.model``);
    they are read where this is called.  Other columns of ``docs`` are not read.
    """
    models = []
    for file in (file_a, file_b):
        with open(file, "rb") as stream:
            models.append((os.path.splitext(file)[1], stream.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = [load_tokenizer(*m) for m in models]
        for batch in batches:
            # Tokens take more memory than their text, so few texts at a time are held.
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                yield _aligned_batch(part["doc_id"], part["text"], *tokenizers)

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = "n_a long, n_b long, n_groups long, groups string, links array<struct<a: int, b: int, n: int>>"
    return docs.select("doc_id", "text").mapInArrow(align, f"doc_id {kind}, {columns}")


def stored(aligned: DataFrame) -> DataFrame:
    """``aligned`` written to the checkpoint folder as Parquet, with a number for each row."""
    folder = f"{checkpoint_root(aligned.sparkSession)}/aligned-{new_run_id()}"
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    return aligned.sparkSession.read.parquet(folder)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How usual the links of each ``row`` are among those of all rows (``row``, ``links``).

    The count of a pair of ids is the number of links between them in all rows.  Returns,
    for rows with links, ``row``, ``n_best`` (links whose count is the highest of their
    ``b``) and ``count_sum`` (the counts of all links).
    """
    linked = aligned.select("row", F.explode("links").alias("link")).select("row", "link.*")
    counted = linked.groupBy(PAIR).agg(F.sum("n").alias("count"))
    best = F.col("count") == F.max("count").over(Window.partitionBy("b"))
    pairs = materialise(counted.withColumn("best", best.cast("long")))
    total = pairs.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    is_common = F.col("count") * COMMON_PAIRS >= total
    common = F.broadcast(pairs.where(is_common))
    # Any other pair is too rare for its rows to fill a task.
    rare = linked.join(common, PAIR, "left_anti").join(pairs.where(~is_common), PAIR)
    weighed = linked.join(common, PAIR).select("row", "n", "count", "best").unionByName(rare.select("row", "n", "count", "best"))
    return weighed.groupBy("row").agg(
        F.sum(F.col("n") * F.col("best")).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum")
    )
