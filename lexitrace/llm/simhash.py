"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's fingerprint holds the majority bit of its word shingles' hashes;
texts that share most shingles differ in few bits.  Fingerprints within
``max_distance`` bits are linked, and linked documents form components.

The search is exact.  A fingerprint is cut into ``max_distance + 2`` bands; two
fingerprints at most ``max_distance`` bits apart agree on two of them at least,
so every pair of bands makes a shard key and each shard gets a BK-tree of its
own: children hang below their parent by their integer Hamming distance, and a
search follows only edges within the radius.  A shard with more fingerprints
than one tree may hold is spread over several trees, and each fingerprint is
sent to the trees that come before its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitrace.llm.components import connected_components, materialise

HASH_SEED = 42
BITS = 64
UNSIGNED = (1 << BITS) - 1
# Fingerprints one BK-tree may hold; larger shards get several trees.
TREE_SIZE = 2000


def simhash(text: bytes | None, shingle_words: int) -> int:
    """Signed 64-bit fingerprint of a UTF-8 text; 0 without any word.

    ASCII letters count in lower case and words end at ASCII white space.
    Repeated shingles count as often as they occur.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), HASH_SEED) for i in range(last)), "<u8", last
    )
    bits = np.unpackbits(hashes.view(np.uint8).reshape(last, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > last
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """``simhash`` of a string column as a long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return of(text.cast("binary"))


class BKTree:
    """Distinct 64-bit fingerprints, found again by Hamming distance."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while distance := (node[0] ^ value).bit_count():
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = (value, {})
                return
            node = child

    def within(self, value: int, radius: int) -> list[int]:
        found, open_nodes = [], [self.root] if self.root else []
        while open_nodes:
            held, children = open_nodes.pop()
            distance = (held ^ value).bit_count()
            if distance <= radius:
                found.append(held)
            open_nodes += [c for edge, c in children.items() if distance - radius <= edge <= distance + radius]
        return found


def _shard_keys(fp: Column, max_distance: int) -> Column:
    """One key per pair of bands: the fingerprint with all other bits cleared, beside the pair's number."""
    cuts = np.linspace(0, BITS, max_distance + 3).round().astype(int)
    bands = [((1 << int(hi)) - 1) ^ ((1 << int(lo)) - 1) for lo, hi in zip(cuts, cuts[1:])]
    masks = [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(bands, 2)]
    return F.array(*[F.struct(F.lit(i).alias("pair"), fp.bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)])


def _search_trees(frames: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Links found by the trees of a partition sorted by tree, owners first.

    Fingerprints of one tree that are linked, also through others, share a root;
    only the link to the root leaves the task, so a group of many copies gives
    as many links as members.
    """
    tree, roots, ids, current = BKTree(), {}, {}, None

    def root(value: int) -> int:
        while roots[value] != value:
            roots[value] = value = roots[roots[value]]
        return value

    for frame in frames:
        links = []
        columns = (frame[c].tolist() for c in ("pair", "bits", "tree", "guest", "fp", "doc"))
        for pair, bits, number, guest, fp, doc in zip(*columns):
            if (pair, bits, number) != current:
                links += [(ids[v], ids[r]) for v in roots if (r := root(v)) != v]
                tree, roots, ids, current = BKTree(), {}, {}, (pair, bits, number)
            fp &= UNSIGNED
            near = {root(v) for v in tree.within(fp, radius)}
            if guest:
                links += [(doc, ids[r]) for r in near]
            else:
                tree.add(fp)
                roots[fp], ids[fp] = fp, doc
                for r in near:
                    roots[r] = fp
        yield pd.DataFrame(links, columns=["src", "dst"], dtype="int64")
    yield pd.DataFrame([(ids[v], ids[r]) for v in roots if (r := root(v)) != v], columns=["src", "dst"], dtype="int64")


def fingerprint_links(prints: DataFrame, max_distance: int = 3, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links (``src``, ``dst``) that connect all ``prints`` (``fp`` distinct, ``doc``)
    at most ``max_distance`` bits apart, directly or through others."""
    keyed = prints.select("fp", "doc", F.explode(_shard_keys(F.col("fp"), max_distance)).alias("k")).select("fp", "doc", "k.*")
    shards = keyed.groupBy("pair", "bits").agg(F.count("*").alias("n")).where("n > 1")
    trees = F.ceil(F.col("n") / tree_size)
    owned = keyed.join(shards, ["pair", "bits"]).withColumn("own", F.pmod(F.xxhash64("fp"), trees).cast("int"))
    visits = owned.select("*", F.explode(F.sequence(F.lit(0), "own")).alias("tree")).withColumn("guest", F.expr("tree != own"))
    placed = visits.repartition("pair", "bits", "tree").sortWithinPartitions("pair", "bits", "tree", "guest")
    return placed.select("pair", "bits", "tree", "guest", "fp", "doc").mapInPandas(
        lambda frames: _search_trees(frames, max_distance), "src long, dst long"
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Fingerprint and component of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest doc_id reachable over links, its own included.  A null or empty text
    has fingerprint zero and is linked like any other.  A null doc_id names no
    document: such a row gets the component of the rows it is close to, null if
    none of them has an id.  Other columns of ``docs`` are not read.
    """
    prints = materialise(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")))
    distinct = materialise(prints.where("doc_id IS NOT NULL").groupBy("fp").agg(F.min("doc_id").alias("doc")))
    groups = connected_components(fingerprint_links(distinct, max_distance))
    labelled = distinct.join(groups, distinct.doc == groups.node, "left").select(
        "fp", F.coalesce("component", "doc").alias("component_id")
    )
    return prints.join(labelled, "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest doc_id.

    All columns stay as they are.  Of several rows with that doc_id one stays;
    rows without a doc_id stay, as nothing could refer to them.
    """
    found = near_duplicates(docs, shingle_words, max_distance)
    kept = found.where("doc_id = component_id").select("doc_id").distinct()
    survivors = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return survivors.select(docs.columns).unionByName(docs.where("doc_id IS NULL"))
