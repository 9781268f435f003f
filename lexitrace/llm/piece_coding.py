"""SentencePiece encoding and decoding of documents of any length.

Ordinary texts are encoded whole by the sentencepiece library.  A giant text is
cut into chunks that are encoded in parallel, with the result of encoding it
whole.  The method is a max-plus scan:

* A byte-pair encoding is the one path through the text on which each two
  neighbouring pieces are themselves the encoding of their joint text.  Steps
  between other neighbours weigh minus infinity, a piece weighs its score.
* Where a chunk begins and ends, the path is in one of a few states: the piece
  that reaches over the boundary.  Each chunk yields a matrix of the best weight
  from every entry state to every exit state.
* Max-plus products of the matrices are associative.  They give each chunk's
  state on the best path of the whole text, and every chunk then traces its own
  pieces back.
* No piece of a usual model goes on past the end of a word, so every path meets at
  the first and at the last word that begins in a chunk.  Between the two there is
  nothing to choose: the library encodes that part, and only the words at the
  chunk's edges are searched.  Text without spaces is searched in full.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
WORD_START = re.compile(f"(?<!{SPACE}){SPACE}")
# Code points from which a text is cut, and those of a chunk.
GIANT_CHARS = 65_536
CHUNK_CHARS = 16_384

State = tuple[int, str]  # code points past the chunk boundary, and the piece that ends there


class PieceModel:
    """A byte-pair SentencePiece model with the pieces its merges can form."""

    def __init__(self, proto: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=proto)
        lib = self.library
        plain = [i for i in range(lib.vocab_size()) if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))]
        self.ids = {lib.id_to_piece(i): i for i in plain}
        self.scores = {piece: lib.get_score(i) for piece, i in self.ids.items()}
        self.reach = max(map(len, self.ids))
        self.spans_words = any(WORD_START.search(piece, 1) for piece in self.ids)
        self.follows = lru_cache(1 << 18)(self._follows)

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text: the neighbours with the highest-scoring union merge first."""
        parts = list(text)
        while len(parts) > 1:
            unions = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(unions)
            if best == -np.inf:
                break
            at = unions.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _follows(self, before: str, piece: str) -> bool:
        return self.merge(before + piece) == ([before, piece] if before else [piece])

    def piece_ids(self, piece: str) -> list[int]:
        """A piece's id, or those of its bytes if the model lacks the character."""
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.library.piece_to_id(f"<0x{byte:02X}>") for byte in piece.encode()]

    def paths(self, text: str, start: int, before: str, stop: int) -> Iterator[tuple[int, int, str, float]]:
        """Last piece of every prefix that begins at ``start`` after the piece ``before``.

        Yields end, start, piece and weight for ends in order; pieces begin before ``stop``.
        """
        last: dict[int, tuple[str, float]] = {start: (before, 0.0)}
        for end in range(start + 1, min(len(text), stop + self.reach - 1) + 1):
            for begin in range(max(start, end - self.reach), min(end, stop)):
                piece = text[begin:end]
                if (score := self.scores.get(piece)) is None:
                    if end - begin > 1:
                        continue
                    score = 0.0
                if begin in last and self.follows(last[begin][0], piece):
                    # No second piece can end here: a prefix has one encoding.
                    last[end] = (piece, last[begin][1] + score)
                    yield end, begin, *last[end]
                    break

    def entries(self, text: str, boundary: int) -> list[State]:
        """States in which a path may cross ``boundary``: every piece of the text that reaches it."""
        if boundary == 0:
            return [(0, "")]
        found = []
        for begin in range(max(0, boundary - self.reach), boundary):
            for end in range(boundary, min(len(text), begin + self.reach) + 1):
                if text[begin:end] in self.ids or end - begin == 1:
                    found.append((end - boundary, text[begin:end]))
        return found

    def word_starts(self, text: str, lo: int, hi: int) -> tuple[int, int] | None:
        """First and last place in ``text[lo:hi]`` that no piece can span."""
        starts = [] if self.spans_words else [m.start() for m in WORD_START.finditer(text, lo, hi)]
        return (starts[0], starts[-1]) if starts else None

    def transfer(self, text: str, lo: int, hi: int) -> dict[State, dict[State, float]]:
        """Best weight from each state at ``lo`` to each state at ``hi``.

        What lies between the first and the last word start weighs the same on
        every path and is left out.
        """
        if (words := self.word_starts(text, lo, hi)) is None:
            return self.searched_transfer(text, lo, hi)
        first, last = words
        exits = {(end - hi, piece): weight for end, _, piece, weight in self.paths(text, last, "", hi) if end >= hi}
        matrix = {}
        for ahead, before in self.entries(text, lo):
            reached = {lo + ahead: 0.0} | {end: weight for end, _, _, weight in self.paths(text, lo + ahead, before, first)}
            if first in reached:
                matrix[(ahead, before)] = {leave: reached[first] + weight for leave, weight in exits.items()}
        return matrix

    def searched_transfer(self, text: str, lo: int, hi: int) -> dict[State, dict[State, float]]:
        """The same for a chunk in which no word begins.

        Paths from different states soon agree; from there on they share one search.
        """
        matrix, first = {}, {}
        for ahead, before in self.entries(text, lo):
            if lo + ahead >= hi:
                matrix[(ahead, before)] = {(lo + ahead - hi, before): 0.0}
                continue
            exits, run, searched = {}, 0, {}
            for end, begin, piece, weight in self.paths(text, lo + ahead, before, hi):
                searched[end] = (begin, piece, weight)
                if end >= hi:
                    exits[(end - hi, piece)] = weight
                run = run + 1 if end in first and first[end][:2] == (begin, piece) else 0
                if run > self.reach and end < hi:
                    gain = weight - first[end][2]
                    exits = {(e - hi, p): w + gain for e, (_, p, w) in first.items() if e >= hi}
                    break
            else:
                first = max(first, searched, key=len)
            matrix[(ahead, before)] = exits
        return matrix

    def trace(self, text: str, lo: int, hi: int, entry: State, leave: State) -> list[int]:
        """Ids of the pieces after ``entry`` up to and including ``leave``."""
        start, end = lo + entry[0], hi + leave[0]
        if (words := self.word_starts(text, lo, hi)) is None:
            return self.walk(text, start, entry[1], end, hi)
        first, last = words
        # The library puts the space before the first word itself.
        between = self.library.encode(text[first + 1 : last].replace(SPACE, " "))
        return self.walk(text, start, entry[1], first, first) + between + self.walk(text, last, "", end, hi)

    def walk(self, text: str, start: int, before: str, end: int, stop: int) -> list[int]:
        """Ids of the pieces of ``text[start:end]`` after the piece ``before``."""
        steps = {at: (begin, piece) for at, begin, piece, _ in self.paths(text, start, before, stop)}
        pieces = []
        while end > start:
            end, piece = steps[end]
            pieces.append(piece)
        return [i for piece in reversed(pieces) for i in self.piece_ids(piece)]


@lru_cache(2)
def load_model(proto: bytes) -> PieceModel:
    return PieceModel(proto)


def best_states(matrices: list[dict[State, dict[State, float]]]) -> list[State]:
    """States at all boundaries on the best path through consecutive chunks."""
    reached, back = {(0, ""): 0.0}, []
    for matrix in matrices:
        ahead: dict[State, tuple[float, State]] = {}
        for entry, weight in reached.items():
            for leave, more in matrix.get(entry, {}).items():
                if leave not in ahead or weight + more > ahead[leave][0]:
                    ahead[leave] = (weight + more, entry)
        back.append({leave: entry for leave, (_, entry) in ahead.items()})
        reached = {leave: weight for leave, (weight, _) in ahead.items()}
    states = [max((s for s in reached if s[0] == 0), key=reached.get)]
    for entries in reversed(back):
        states.append(entries[states[-1]])
    return states[::-1]


def _cut(proto: bytes, chunk_chars: int):
    """Chunks of each text, with enough context on both sides for pieces over the boundary."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reach = load_model(proto).reach
        for frame in frames:
            for key, text in zip(frame["key"], frame["text"]):
                spaced = SPACE + text.replace(" ", SPACE)
                starts = range(0, len(spaced), chunk_chars)
                rows = [
                    (key, k, spaced[max(0, lo - reach) : lo + chunk_chars + reach], min(lo, reach), min(chunk_chars, len(spaced) - lo))
                    for k, lo in enumerate(starts)
                ]
                yield pd.DataFrame(rows, columns=["key", "chunk", "piece_text", "lo", "size"])

    return cut


def _encode_giants(texts: DataFrame, proto: bytes, chunk_chars: int) -> DataFrame:
    """``key`` and ``tokens`` of distinct giant ``texts`` (``key``, ``text``)."""
    state = "struct<ahead: int, piece: string>"
    chunks = texts.mapInPandas(_cut(proto, chunk_chars), "key string, chunk int, piece_text string, lo int, size int")
    spread = chunks.repartition("key", "chunk")

    @F.pandas_udf(f"array<struct<entry: {state}, leave: {state}, weight: double>>")
    def transfers(text: pd.Series, lo: pd.Series, size: pd.Series) -> pd.Series:
        model = load_model(proto)
        found = (model.transfer(t, a, a + n) for t, a, n in zip(text, lo, size))
        return pd.Series([[(e, s, w) for e, row in m.items() for s, w in row.items()] for m in found])

    def scan(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("chunk")
        matrices = []
        for cells in frame["cells"]:
            matrix: dict[State, dict[State, float]] = {}
            for cell in cells:
                entry, leave = ((s["ahead"], s["piece"]) for s in (cell["entry"], cell["leave"]))
                matrix.setdefault(entry, {})[leave] = cell["weight"]
            matrices.append(matrix)
        states = best_states(matrices)
        rows = [(key[0], k, *a, *b) for k, a, b in zip(frame["chunk"], states, states[1:])]
        return pd.DataFrame(rows, columns=["key", "chunk", "ahead", "before", "leave_ahead", "leave"])

    @F.pandas_udf("array<int>")
    def traced(text: pd.Series, lo: pd.Series, size: pd.Series, a: pd.Series, p: pd.Series, b: pd.Series, q: pd.Series) -> pd.Series:
        model = load_model(proto)
        return pd.Series([model.trace(t, s, s + n, (i, x), (j, y)) for t, s, n, i, x, j, y in zip(text, lo, size, a, p, b, q)])

    cells = spread.select("key", "chunk", transfers("piece_text", "lo", "size").alias("cells"))
    states = cells.groupBy("key").applyInPandas(scan, "key string, chunk int, ahead int, before string, leave_ahead int, leave string")
    ids = traced("piece_text", "lo", "size", "ahead", "before", "leave_ahead", "leave")
    coded = spread.join(states, ["key", "chunk"]).select("key", F.struct("chunk", ids.alias("ids")).alias("part"))
    parts = F.transform(F.array_sort(F.collect_list("part")), lambda part: part["ids"])
    return coded.groupBy("key").agg(F.flatten(parts).alias("tokens"))


def encode_documents(
    docs: DataFrame, model_file: str, giant_chars: int = GIANT_CHARS, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """``doc_id`` and ``tokens`` (array of ids) of every row of ``docs`` (``doc_id``, ``text``).

    The ids are those of the library for the whole text, whatever its length.  A
    null or empty text has no tokens.  Repeated giant texts are encoded once.
    ``model_file`` is read where this is called; tasks get its content.
    """
    with open(model_file, "rb") as stream:
        proto = stream.read()

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        library = load_model(proto).library
        ids, ends = array("i"), array("i", [0])
        for text in texts:
            ids.extend(library.encode(text.as_py() or ""))
            ends.append(len(ids))
        return pa.ListArray.from_arrays(pa.array(np.asarray(ends)), pa.array(np.asarray(ids)))

    giant = F.coalesce(F.length("text") > giant_chars, F.lit(False))
    short = docs.where(~giant).select("doc_id", encoded("text").alias("tokens"))
    keyed = docs.where(giant).select("doc_id", "text", F.sha2("text", 256).alias("key"))
    tokens = _encode_giants(keyed.dropDuplicates(["key"]).select("key", "text"), proto, chunk_chars)
    return short.unionByName(keyed.select("doc_id", "key").join(tokens, "key").select("doc_id", "tokens"))


def decoded(tokens: Column, model_file: str) -> Column:
    """Text of an array of ids, without the space that encoding puts before it.

    The pieces are looked up as hexadecimal bytes, because the bytes of a character
    that the model lacks are pieces of their own.  Ids outside the model and control
    pieces give no text.
    """
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)

    def hex_bytes(i: int) -> str:
        piece = library.id_to_piece(i)
        if library.is_byte(i):
            return piece[3:5]
        return "" if library.is_control(i) else (" ⁇ " if library.is_unknown(i) else piece.replace(SPACE, " ")).encode().hex()

    pieces = F.split(F.lit(",".join(map(hex_bytes, range(library.vocab_size())))), ",")
    joined = F.array_join(F.transform(tokens, lambda i: F.get(pieces, i)), "")
    return F.regexp_replace(F.make_valid_utf8(F.unhex(joined).cast("string")), "^ ", "")
