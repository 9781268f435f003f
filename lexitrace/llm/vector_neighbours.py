"""Near-duplicate embeddings by NN-descent.

A neighbour graph starts from the leaves of random-projection trees and is refined
by joining each vector's neighbours with one another, until no more links appear.
Lists are short, so a list full of links does not show them all.  Wherever vectors
are compared, ties therefore join everything that is linked there, whatever the lists
keep; components come from the ties, and links are counted within them in blocks.  An audit compares a sample with all vectors, and more trees are grown
until its recall is reached.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexitrace.llm.components import connected_components, materialise
from lexitrace.llm.sampling import bounded_sample
from lexitrace.operators.joins import small_side

MIN_TREES = 12
# Share of pairs without other neighbours that must meet in a leaf of some tree.
PAIR_RECALL = 0.99
LEAF_SIZE = 256
# Trees split the vectors around this share of their mean, so that a direction common to
# all does not fill one leaf.  The whole mean would leave copies of one vector nothing but
# rounding errors to be split by.
CENTRED = 0.9
# Where less than this is left of the squared length, as among copies of few vectors, the
# number of trees no longer grows; the audit then decides whether more are needed.
MIN_SPREAD = 0.25
# Vectors that are compared at once, at most; larger leaves and components are split.
BLOCK_SIZE = 1000
LIST_SIZE = 12
# The audit's sample grows from the first size until it has enough vectors with links,
# at most to the last size.
AUDIT_VECTORS = 500
AUDIT_LINKED = 200
MAX_AUDIT_VECTORS = 8000
MIN_RECALL = 0.98

# A tie says that two vectors are in one component; it has no cosine of its own.
EDGE = "src long, dst long, cosine double, tie boolean"


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as a matrix of unit rows in double precision."""
    matrix = np.stack(vectors.to_numpy()).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def comparable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``dim``, ``vector`` of rows that can be close to others, one for each vec_id."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = F.col("vec_id").isNotNull() & whole & F.exists("embedding", lambda x: x != 0)
    rows = vectors.where(usable).select("vec_id", F.size("embedding").alias("dim"), F.col("embedding").alias("vector"))
    return rows.dropDuplicates(["vec_id"])


def _smallest_linked(labels: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """Smallest label that each row reaches over ``linked`` pairs."""
    while True:
        lower = np.minimum(labels, np.where(linked, labels, np.iinfo(np.int64).max).min(axis=1))
        if np.array_equal(lower, labels):
            return labels
        labels = lower


def _best_edges(ids: np.ndarray, labels: np.ndarray, units: np.ndarray, keep: int, min_cosine: float) -> tuple[np.ndarray, ...]:
    """Columns of ``EDGE``: each row's ``keep`` closest others, and ties between the
    labels of all rows that links of ``min_cosine`` join here."""
    least, cosine = weakest_edge(min_cosine), units @ units.T
    np.fill_diagonal(cosine, -1.0)
    rows = np.nonzero((cosine >= least).any(axis=1))[0]
    if len(rows) < 2:
        return ids[:0], ids[:0], cosine[0, :0], ids[:0] > 0
    ids, labels, cosine = ids[rows], labels[rows], cosine[np.ix_(rows, rows)]
    top = np.argpartition(-cosine, min(keep, len(ids) - 1) - 1, axis=1)[:, :keep]
    values = np.take_along_axis(cosine, top, axis=1)
    r, c = np.nonzero(values >= least)
    lowest = _smallest_linked(labels, cosine >= min_cosine)
    ties = np.unique(np.stack([labels, lowest], axis=1)[labels != lowest], axis=0)
    return (
        np.concatenate([ids[r], ties[:, 0]]),
        np.concatenate([ids[top[r, c]], ties[:, 1]]),
        np.concatenate([values[r, c], np.zeros(len(ties))]),
        np.arange(len(r) + len(ties)) >= len(r),
    )


def weakest_edge(min_cosine: float) -> float:
    """The cosine that two steps of ``min_cosine`` guarantee; weaker edges cannot lead
    from one link to the next."""
    return 2 * min_cosine**2 - 1


def labelled(vectors: DataFrame, members: DataFrame | None) -> DataFrame:
    """``vectors`` with ``label``: the component known so far, or the vector's own id."""
    if members is None:
        return vectors.withColumn("label", F.col("vec_id"))
    known = members.select(F.col("node").alias("vec_id"), "component")
    return vectors.join(known, "vec_id", "left").withColumn("label", F.coalesce("component", "vec_id")).drop("component")


def shared_directions(vectors: DataFrame) -> dict[int, np.ndarray]:
    """The mean unit vector for each length of ``vectors``."""

    def totals(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for dim, rows in frame.groupby("dim"):
                total = unit_rows(rows["vector"]).sum(axis=0)
                yield pd.DataFrame({"dim": dim, "place": np.arange(dim), "total": total, "rows": len(rows)})

    sums = vectors.select("dim", "vector").mapInPandas(totals, "dim int, place int, total double, rows long")
    means = sums.groupBy("dim", "place").agg((F.sum("total") / F.sum("rows")).alias("mean")).toPandas()
    return {int(dim): part.sort_values("place")["mean"].to_numpy() for dim, part in means.groupby("dim")}


def centred_cosine(min_cosine: float, mean: np.ndarray) -> float:
    """Cosine of two unit vectors at ``min_cosine`` after ``CENTRED`` of ``mean`` is taken away, at usual distances from it."""
    spread = 1 - CENTRED * (2 - CENTRED) * float(mean @ mean)
    return 1 - (1 - min_cosine) / max(spread, MIN_SPREAD)


def trees_needed(leaf_bits: int, min_cosine: float) -> int:
    """Trees in which a pair at ``min_cosine`` shares a leaf with a chance of ``PAIR_RECALL``.

    A random plane separates two vectors with a chance of their angle over pi.
    """
    together = min((1 - np.arccos(min_cosine) / np.pi) ** leaf_bits, 0.999)
    return max(MIN_TREES, int(np.ceil(np.log(1 - PAIR_RECALL) / np.log1p(-together))))


def _tree_edges(vectors: DataFrame, leaf_bits: int, seed: int, min_cosine: float) -> DataFrame:
    """Edges between close vectors that share a leaf of a random-projection tree."""
    means = shared_directions(vectors)
    trees = max((trees_needed(leaf_bits, centred_cosine(min_cosine, mean)) for mean in means.values()), default=MIN_TREES)

    def leaves(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for dim, rows in frame.groupby("dim"):
                planes = np.random.default_rng([seed, dim]).standard_normal((dim, trees * leaf_bits))
                centred = unit_rows(rows["vector"]) - CENTRED * means[dim]
                bits = (centred @ planes > 0).reshape(len(rows), trees, leaf_bits)
                codes = bits @ (1 << np.arange(leaf_bits, dtype=np.int64))
                yield pd.DataFrame({"vec_id": rows["vec_id"], "dim": dim, "vector": rows["vector"], "label": rows["label"], "leaves": list(codes)})

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        ids, labels = frame["vec_id"].to_numpy(), frame["label"].to_numpy()
        found = _best_edges(ids, labels, unit_rows(frame["vector"]), LIST_SIZE, min_cosine)
        return pd.DataFrame(dict(zip(("src", "dst", "cosine", "tie"), found)))

    coded = vectors.mapInPandas(leaves, "vec_id long, dim int, vector array<float>, label long, leaves array<long>")
    placed = coded.select("vec_id", "dim", "vector", "label", F.posexplode("leaves").alias("tree", "leaf"))
    sizes = placed.groupBy("dim", "tree", "leaf").agg(F.ceil(F.count("*") / BLOCK_SIZE).alias("blocks"))
    split = placed.join(small_side(sizes.where("blocks > 1")), ["dim", "tree", "leaf"], "left")
    block = F.pmod(F.xxhash64("vec_id", "tree", F.lit(seed)), F.coalesce("blocks", F.lit(1)))
    keyed = split.withColumn("block", block)
    return keyed.groupBy("dim", "tree", "leaf", "block").applyInPandas(compare, EDGE)


def _shortlist(edges: DataFrame) -> DataFrame:
    """Each vector's closest ``LIST_SIZE`` neighbours, and all ties."""
    ordered = Window.partitionBy("src", "tie").orderBy(F.desc("cosine"), "dst")
    ranked = edges.distinct().withColumn("place", F.row_number().over(ordered))
    return ranked.where(F.col("tie") | (F.col("place") <= LIST_SIZE)).select("src", "dst", "cosine", "tie")


def _neighbour_join(vectors: DataFrame, graph: DataFrame, min_cosine: float) -> DataFrame:
    """Edges among the neighbours of each vector.

    A vector is met by those on its list and by at most ``BLOCK_SIZE`` at once of
    those that list it, so a popular vector does not gather a group in one task.
    """

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for ids, labels, rows in zip(frame["ids"], frame["labels"], frame["vectors"]):
                found.append(_best_edges(ids, labels, unit_rows(pd.Series(list(rows))), 3, min_cosine))
            parts = [np.concatenate(p) for p in zip(*found)] if found else [[], [], [], []]
            kinds = {"src": "int64", "dst": "int64", "tie": "bool"}
            yield pd.DataFrame(dict(zip(("src", "dst", "cosine", "tie"), parts))).astype(kinds)

    graph = graph.where("NOT tie")
    met = graph.select(F.col("src").alias("at"), F.col("dst").alias("vec_id"), F.lit(-1).cast("long").alias("part"))
    listed = graph.select(F.col("dst").alias("at"), F.col("src").alias("vec_id"), F.pmod(F.xxhash64("src"), F.lit(1 << 20)).alias("part"))
    crowd = graph.groupBy(F.col("dst").alias("at")).agg(F.ceil(F.count("*") / (4 * LIST_SIZE)).alias("parts"))
    listed = listed.join(crowd, "at").select("at", "vec_id", (F.col("part") % F.col("parts")).alias("part"))
    around = met.union(listed).distinct().join(vectors, "vec_id")
    groups = around.groupBy("at", "part", "dim").agg(
        F.collect_list("vec_id").alias("ids"), F.collect_list("label").alias("labels"), F.collect_list("vector").alias("vectors")
    )
    return groups.where(F.size("ids") > 1).select("ids", "labels", "vectors").mapInPandas(compare, EDGE)


def _merged(graph: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``graph`` with one tie for each vector of a component, and the components."""
    members = materialise(connected_components(graph.where("tie")))
    ties = members.where("node != component").select("node", "component", F.lit(0.0), F.lit(True))
    return graph.where("NOT tie").union(ties), members


def neighbour_graph(
    vectors: DataFrame, graph: DataFrame | None, members: DataFrame | None, seed: int, min_cosine: float
) -> tuple[DataFrame, DataFrame]:
    """Neighbour lists with ties, and components (``node``, ``component``), after growing
    new trees and refining until links stop appearing."""
    leaf_bits = max(1, int(np.ceil(np.log2(max(1, vectors.count()) / LEAF_SIZE))))
    edges = _tree_edges(labelled(vectors, members), leaf_bits, seed, min_cosine)
    graph, members = _merged(materialise(_shortlist(edges if graph is None else edges.union(graph))))
    links = -1.0
    while True:
        total = graph.agg(F.sum("cosine")).first()[0] or 0.0
        if total <= links * 1.001:
            return _merged(graph)
        links = total
        graph = materialise(_shortlist(graph.union(_neighbour_join(labelled(vectors, members), graph, min_cosine))))


def enlarged_lists(vectors: DataFrame, members: DataFrame, min_cosine: float) -> DataFrame:
    """``vec_id``, ``n_links``: links of each vector within its component, counted in blocks.

    ``members`` has ``node``, ``component``.  Pairs are counted where they are
    compared and never leave the task.
    """

    def compare(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, rows in frame.groupby("component"):
            units, block = unit_rows(rows["vector"]), rows["block"].to_numpy()
            ids, low, high = rows["vec_id"].to_numpy(), block == key[1], block == key[2]
            close = units[low] @ units[high].T >= min_cosine
            found.append(pd.DataFrame({"vec_id": ids[low], "n": close.sum(axis=1)}))
            if key[1] != key[2]:
                found.append(pd.DataFrame({"vec_id": ids[high], "n": close.sum(axis=0)}))
        return pd.concat(found)

    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_SIZE).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = members.join(sizes, "component").select("component", "node", "blocks", own.alias("block"))
    held = placed.join(vectors, placed.node == vectors.vec_id).drop("node", "dim")
    paired = held.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    # Small components share a task; a component of several blocks has one for each pair of them.
    packs = max(1, members.count() // BLOCK_SIZE)
    pack = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(packs))).otherwise(F.col("component") + packs)
    keyed = paired.select("*", pack.alias("pack"), F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    counted = keyed.groupBy("pack", "low", "high").applyInPandas(compare, "vec_id long, n long")
    return counted.groupBy("vec_id").agg((F.sum("n") - 1).alias("n_links"))


def _count_links(vectors: DataFrame, sample: pd.DataFrame, min_cosine: float) -> DataFrame:
    """``vec_id``, ``n``: links of each vector of ``sample`` that has any, by comparing it with all."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for dim, rows in frame.groupby("dim"):
                asked, units = sample[sample["dim"] == dim], unit_rows(rows["vector"])
                for at in range(0, len(asked), AUDIT_VECTORS):
                    part = asked.iloc[at : at + AUDIT_VECTORS]
                    close = unit_rows(part["vector"]) @ units.T >= min_cosine
                    yield pd.DataFrame({"vec_id": part["vec_id"], "n": close.sum(axis=1)})

    return vectors.mapInPandas(compare, "vec_id long, n long").groupBy("vec_id").agg((F.sum("n") - 1).alias("n")).where("n > 0")


def true_links(vectors: DataFrame, min_cosine: float) -> DataFrame:
    """``vec_id``, ``n``: links of a sample of vectors that have links.

    Where links are so rare that the largest sample has few, the number of trees
    alone vouches for their recall.
    """
    size, rows = AUDIT_VECTORS, vectors.count()
    while True:
        sample = bounded_sample(vectors, size, F.col("vec_id"), F.lit(3)).toPandas()
        linked = materialise(_count_links(vectors, sample, min_cosine))
        if size >= min(rows, MAX_AUDIT_VECTORS) or linked.count() >= AUDIT_LINKED:
            return linked
        size *= 4


def audit(true: DataFrame, found: DataFrame) -> float:
    """Mean share of its ``true`` links (``vec_id``, ``n``) that a vector has in ``found`` (``vec_id``, ``n_links``)."""
    share = F.least("n", F.coalesce("n_links", F.lit(0))) / F.col("n")
    recall = true.join(found, "vec_id", "left").agg(F.avg(share)).first()[0]
    return 1.0 if recall is None else recall


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.95, min_recall: float = MIN_RECALL) -> DataFrame:
    """Links and components of every row of ``vectors`` (``vec_id``, ``embedding``).

    Returns ``vec_id``, ``n_links`` (other vectors with a cosine of ``min_cosine``
    or more), ``component_id`` (smallest vec_id reachable by links, its own
    included) and ``kept`` (whether the row represents its component).

    Vectors that are null, empty or zero, or hold a null or non-finite number, and
    rows without vec_id link with nothing.  Of rows that repeat a vec_id one is
    compared, and all get its result.  Vectors of different lengths are not linked.
    """
    usable, graph, members = materialise(comparable(vectors)), None, None
    true = true_links(usable, min_cosine)
    for seed in count():
        graph, members = neighbour_graph(usable, graph, members, seed, min_cosine)
        lists = materialise(enlarged_lists(usable, members, min_cosine))
        if audit(true, lists) >= min_recall:
            break
    result = members.join(lists, members.node == lists.vec_id).select("node", "component", "n_links")
    component = F.coalesce("component", "vec_id")
    return vectors.join(result, vectors.vec_id == result.node, "left").select(
        vectors.vec_id,
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
