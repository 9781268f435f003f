"""Merkle manifests against a plain recursive tree.  All rows are made up."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lexitrace.llm import manifest

SCHEMA = "doc_id long, lang string, text string, root string, leaf int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(leaves):
    """Root, and for each leaf the digests beside its way up."""
    nodes, proofs = [(leaf, [i]) for i, leaf in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        above = []
        for i in range(0, len(nodes), 2):
            run = nodes[i : i + 2]
            for k, (_, members) in enumerate(run):
                for m in members:
                    proofs[m].append("".join(d for j, (d, _) in enumerate(run) if j != k))
            above.append((digest(*[d for d, _ in run]), [m for _, members in run for m in members]))
        nodes = above
    return nodes[0][0], proofs


@pytest.mark.parametrize("sizes", [{"de": 1}, {None: 2, "a": 1, "é": 700, "z": 257, "": 3}])
def test_manifest_equals_a_plain_tree(frame, sizes):
    rows = [(i * 10 + k, lang, None if i % 5 == 0 else f"tëxt {i % 3}", "clash", 1) for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    rows.append(rows[0])
    sizes = {lang: sorted((r for r in rows if r[1] == lang), key=lambda r: r[0]) for lang in sorted(sizes, key=lambda v: (v is not None, (v or "").encode()))}
    of = manifest.row_digest(["doc_id", "lang", "text"])
    claimed = manifest.row_digest(["doc_id", "lang", F.when(F.col("doc_id") == 10, "forged").otherwise(F.col("text"))])
    found = manifest.manifest(frame(rows, SCHEMA), "lang", "doc_id", of, claimed)
    found = found.withColumns({"folded": manifest.fold(F.col("claimed"), F.col("steps")), "proof": manifest.proof_digest(F.col("steps"))})
    trees = {lang: plain_tree([digest(*map(field, r[:3])) for r in group]) for lang, group in sizes.items()}
    root, tops = plain_tree([trees[lang][0] for lang in sizes])
    expected = []
    for (lang, group), top in zip(sizes.items(), tops):
        for row, proof in zip(group, trees[lang][1]):
            expected.append((row[0], digest(*map(field, row[:3])), trees[lang][0], root, digest(*proof, *top), row[0] != 10))
    got = [(r.doc_id, r.leaf, r.subroot, r.root, r.proof, r.folded == r.root) for r in found.collect()]
    assert sorted(got) == sorted(expected)


def test_empty_table_has_no_proofs(frame):
    docs = frame([], SCHEMA)
    assert manifest.manifest(docs, "lang", "doc_id", manifest.row_digest(["doc_id", "text"])).count() == 0
