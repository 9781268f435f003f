"""Near-duplicate operators against brute force.  All texts and vectors are made up."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from lexitrace.llm import components, simhash, vector_neighbours

DOCS = "doc_id long, text string, fingerprint string, component_id int"


def smallest_reachable(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def odd_texts():
    rng = random.Random(3)
    words = [f"word{i}" for i in range(60)] + ["Ärger", "漢字"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 90))) for _ in range(40)]
    texts += [t + " end" for t in texts[:20]] + texts[:5] + [None, "", " \t\n", "a", "A", "a b", "x " * 30_000]
    return texts


def test_components_of_a_chain_and_a_star(frame):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in components.connected_components(frame(links, "src long, dst long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
    assert components.connected_components(frame([], "src long, dst long")).count() == 0


def test_simhash_components_equal_brute_force(frame):
    rows = [(i, text, "old", 1) for i, text in enumerate(odd_texts())]
    found = {r.doc_id: r for r in simhash.near_duplicates(frame(rows, DOCS)).collect()}
    prints = {i: plain_fingerprint(text) for i, text, *_ in rows}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {i: int(r.fingerprint, 16) for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == smallest_reachable(prints, linked)


def test_split_trees_find_the_same_links(frame):
    rng = random.Random(5)
    prints = {rng.getrandbits(60) << 3 | low for low in range(8) for _ in range(3)} | {1 << b for b in range(40)} | {0}
    rows = [(p, i) for i, p in enumerate(sorted(prints))]
    linked = [(a, b) for p, a in rows for q, b in rows if a < b and (p ^ q).bit_count() <= 3]
    links = simhash.fingerprint_links(frame(rows, "fp long, doc long"), tree_size=7)
    found = smallest_reachable(range(len(rows)), [tuple(r) for r in links.collect()])
    assert found == smallest_reachable(range(len(rows)), linked)


def test_one_document_of_each_group_stays(frame):
    rows = [(2, "a b c d", "x", 1), (1, "A b c d", "y", 2), (1, "A b c d", "y", 2), (5, "other words here", None, None), (None, "a b c d", "z", 3)]
    kept = simhash.drop_near_duplicates(frame(rows, DOCS))
    assert sorted((r.doc_id or 0, r.fingerprint or "") for r in kept.collect()) == [(0, "z"), (1, "y"), (5, "")]
    assert simhash.drop_near_duplicates(frame([], DOCS)).count() == 0


def test_vector_links_equal_brute_force(frame):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((30, 16))
    vectors = np.vstack([centres, centres[:10] + 0.05 * rng.standard_normal((10, 16)), centres[0] + 0.08 * rng.standard_normal((60, 16))])
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [], 1), (902, [0.0] * 16, 1), (903, [float("nan")] * 16, 1), (904, [None] * 16, 1), (None, rows[0][1], 1)]
    table = frame(rows, "vec_id long, embedding array<float>, component_id int")
    units = np.float32(vectors).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    linked = [(int(a), int(b)) for a, b in zip(*np.nonzero(near)) if a < b]
    labels = smallest_reachable(range(len(vectors)), linked)
    found = {r.vec_id: r for r in vector_neighbours.near_duplicate_vectors(table).collect()}
    assert len(found) == len(rows)
    for i in range(len(vectors)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (near[i].sum() - 1, labels[i], labels[i] == i)
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i in range(900, 905))
    assert found[None].n_links == 0


def test_dense_groups_are_linked_with_each_other(frame):
    # Two groups of 20 copies at a cosine of 0.96, and a vector of smaller id at 0.86 to both.
    height = (0.86 - 0.86 * 0.96) / 0.28
    first, second, weak = [1.0, 0.0, 0.0], [0.96, 0.28, 0.0], [0.86, height, (1 - 0.86**2 - height**2) ** 0.5]
    rows = [(0, weak)] + [(i, first if i % 2 else second) for i in range(1, 41)]
    found = vector_neighbours.near_duplicate_vectors(frame(rows, "vec_id long, embedding array<float>")).collect()
    expected = [(0, 0, 0, True)] + [(i, 39, 1, i == 1) for i in range(1, 41)]
    assert sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in found) == expected


def test_isolated_pairs_meet_in_tables_of_any_size():
    for leaf_bits in (1, 7, 16, 19, 25):
        together = (1 - np.arccos(0.95) / np.pi) ** leaf_bits
        assert 1 - (1 - together) ** vector_neighbours.trees_needed(leaf_bits, 0.95) >= 0.99


def test_isolated_pairs_that_share_a_direction_are_found(frame):
    # 6,000 vectors with a mean cosine of 0.7 to one another, the last 500 close to the first 500.
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((6000, 48)) + np.eye(48)[0] * (48 * 0.7 / 0.3) ** 0.5
    vectors[5500:] = vectors[:500] + 0.3 * rng.standard_normal((500, 48))
    units = np.float32(vectors).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    links = (units @ units.T >= 0.95).sum(axis=1) - 1
    assert links.sum() > 900
    table = frame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    usable = vector_neighbours.comparable(table)
    assert abs(vector_neighbours.shared_directions(usable)[48] @ units.mean(axis=0) - 0.7) < 0.02
    found = vector_neighbours.near_duplicate_vectors(table).where("n_links > 0").count()
    assert found >= 0.98 * (links > 0).sum()


def test_audit_counts_every_linked_vector_once(frame):
    # One pair and one group of 30 among 3000 vectors without links.
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((3032, 32))
    vectors[1], vectors[3002:] = vectors[0], vectors[2]
    table = frame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    true = vector_neighbours.true_links(vector_neighbours.comparable(table), 0.95)
    assert {r.vec_id: r.n for r in true.collect()} == {0: 1, 1: 1} | {i: 30 for i in (2, *range(3002, 3032))}
    found = frame([(i, 30) for i in (2, *range(3002, 3032))], "vec_id long, n_links long")
    assert abs(vector_neighbours.audit(true, found) - 31 / 33) < 1e-9


def test_no_vectors(frame):
    assert vector_neighbours.near_duplicate_vectors(frame([], "vec_id long, embedding array<float>")).count() == 0
