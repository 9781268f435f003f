"""Alignment of tokenizers against plain sets of byte offsets.  All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from lexitrace.llm import token_alignment
from lexitrace.llm.queries import piece_model_file, tokenizer_file

TEXTS = [None, "", " ", "the cat <s> sat", "  double  spaces \n\t end ", "漢字 ﬁ 👩‍👩‍👧 é́", "a" * 5000, "<|endoftext|>", "\x00 nul", " " * 30_000 + "x", "1,234.5 it's"]


def test_common_ends_equal_an_intersection():
    rng = random.Random(3)
    for n, m in [(0, 5), (1, 1), (1, 400), (50, 60), (300, 20), (1000, 1000)]:
        a, b = (np.array(sorted(rng.sample(range(2000), k))) for k in (n, m))
        at_a, at_b = token_alignment.common_ends(a, b)
        assert a[at_a].tolist() == b[at_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
    clustered = np.concatenate([np.arange(1000), [10**6]])
    assert len(token_alignment.common_ends(clustered, np.array([999, 10**6, 10**7]))[0]) == 2


def test_groups_and_counts_equal_a_plain_alignment(frame):
    rng = random.Random(5)
    texts = TEXTS + [" ".join(rng.choices("lantern harbour quill über tokenization it's 42".split(), k=30)) for _ in range(20)]
    files = tokenizer_file("byte_bpe_50k.json"), piece_model_file()
    a, b = (token_alignment.load_tokenizer(f[f.rindex(".") :], open(f, "rb").read()) for f in files)
    docs = frame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, links string")
    aligned = token_alignment.stored(token_alignment.align_documents(docs, *files))
    rows = {r.doc_id: r for r in aligned.collect()}
    links = {}
    for i, text in enumerate(texts):
        spans = []
        for tokenizer in (a, b):
            at, ends = 0, {}
            ids = tokenizer.library.encode(*([" " + text] if tokenizer is a else [text])) if text else []
            for token in getattr(ids, "ids", ids):
                at += len(tokenizer.pieces[token])
                ends[at] = token
            spans.append(ends)
        links[i] = [(spans[0][end], spans[1][end]) for end in spans[0] if end in spans[1]]
        r = rows[i]
        assert (r.n_a, r.n_b, r.n_groups) == (len(spans[0]), len(spans[1]), len(links[i]))
        assert Counter({(k.a, k.b): k.n for k in r.links}) == Counter(links[i])
        groups = [[[int(t) for t in side.split(",")] for side in g.split("|")] for g in r.groups.split(";") if g]
        for side, ends in enumerate(spans):
            assert [t for g in groups for t in g[side]] == list(ends.values())
        for of_a, of_b in groups:
            assert b"".join(a.pieces[t] for t in of_a) == b"".join(b.pieces[t] for t in of_b)
    counts = Counter(pair for pairs in links.values() for pair in pairs)
    best = {b_id: max(n for (_, other), n in counts.items() if other == b_id) for _, b_id in counts}
    ids = {r.row: i for i, r in rows.items()}
    for common in (token_alignment.COMMON_PAIRS, 20):
        token_alignment.COMMON_PAIRS, usual = common, token_alignment.COMMON_PAIRS
        found = {ids[r.row]: (r.n_best, r.count_sum) for r in token_alignment.link_counts(aligned).collect()}
        token_alignment.COMMON_PAIRS = usual
        assert found == {i: (sum(counts[p] == best[p[1]] for p in pairs), sum(counts[p] for p in pairs)) for i, pairs in links.items() if pairs}


def test_no_documents_and_texts_that_a_model_changes(frame):
    pieces = token_alignment.load_tokenizer(".model", open(piece_model_file(), "rb").read())
    assert pieces.encode("a▁b") is None
    docs = frame([(1, "a▁b")], "doc_id long, text string")
    changed = token_alignment.align_documents(docs, tokenizer_file("byte_bpe_50k.json"), piece_model_file()).first()
    assert tuple(changed) == (1, 0, 0, 0, "", [])
    empty = token_alignment.align_documents(frame([], "doc_id long, text string"), tokenizer_file("byte_bpe_50k.json"), piece_model_file())
    assert token_alignment.link_counts(token_alignment.stored(empty)).count() == 0
