"""Document fingerprints against exact shares of shingles.  All texts are made up."""

from __future__ import annotations

import random

import numpy as np

from lexitrace.llm import fingerprints
from lexitrace.llm.fingerprints import BINS, densified, estimated_likeness, packed_fingerprint, shingle_hashes, splice_with_next

SCHEMA = "doc_id long, text string, fingerprint int, key string"


def estimate(a, b):
    return estimated_likeness(packed_fingerprint(a.encode()), packed_fingerprint(b.encode()))


def shingles(text):
    words = text.split(" ")
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_estimates_are_unbiased_for_short_and_long_texts():
    rng = random.Random(7)
    for n in (8, 60, 500, 5000):
        errors = []
        for _ in range(60 if n < 5000 else 20):
            a = [str(rng.random()) for _ in range(n)]
            b = a[: rng.randrange(n)] + [str(rng.random()) for _ in range(n // 2)]
            x, y = " ".join(a), " ".join(b)
            exact = len(shingles(x) & shingles(y)) / len(shingles(x) | shingles(y))
            errors.append(estimate(x, y) - exact)
        # Few shingles fill many bins each, so single estimates of short texts scatter more.
        assert abs(np.mean(errors)) < 0.03 and np.std(errors) < (0.15 if n == 8 else 0.05)


def test_unrelated_single_shingles_are_not_alike():
    found = [estimate(f"a{i}", f"b{i}") for i in range(300)]
    assert max(found) < 0.08 and estimate("a", "a") == 1.0 and estimate("", " \n") == 1.0 and estimate("", "a") == 0.0


def test_empty_bins_borrow_only_from_filled_ones():
    hashes = shingle_hashes(" ".join(map(str, range(40))).encode())
    values = densified(hashes)
    assert len(values) == BINS and set(values) <= set(hashes)
    assert len(set(values)) > 30


def test_every_text_is_spliced_with_the_next(frame):
    texts = {1: "äb cdé 漢字 xyz" * 5, 2: None, 5: "", 7: "one", 9: "the quick brown fox jumps over the lazy dog " * 50, 12: "é"}
    texts |= {i * i: f"filler {i} " * (i % 7) for i in range(5, 200)}
    rows = sorted([(i, t, 3, "clash") for i, t in [*texts.items(), (7, "one")]], key=lambda r: -r[0])
    expected = []
    for k, (i, text, *_) in enumerate(rows):
        text, following = text or "", rows[(k + 1) % len(rows)][1] or ""
        cut = len(text) // 3
        spliced = text[: len(text) - cut] + following[:cut]
        expected.append((i, text, spliced, *[packed_fingerprint(t.encode()) for t in (text, spliced, following)]))
    assert sorted(map(tuple, splice_with_next(frame(rows, SCHEMA)).collect())) == sorted(expected)


def test_rows_without_ids_single_and_no_documents(frame):
    assert splice_with_next(frame([], SCHEMA)).count() == 0
    single = splice_with_next(frame([(None, "abcdef", 0, None)], SCHEMA)).collect()
    assert [(r.doc_id, r.spliced) for r in single] == [(None, "abcdab")]
    assert splice_with_next(frame([(None, "a", 0, None), (None, "b", 0, None), (3, "a", 0, None), (3, "c", 0, None)], SCHEMA)).count() == 4
    assert fingerprints.BINS * fingerprints.BITS % 8 == 0
