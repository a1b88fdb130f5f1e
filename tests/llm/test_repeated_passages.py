"""Passages cut as repeats, and the suffix array below, against brute force."""

from __future__ import annotations

import random

from sellwise.llm.repeated_passages import cut_repeats
from sellwise.llm.suffix_array import join_strings, suffix_array


def _expected(rows, length):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for k in range(len(raw) - length + 1):
            window = raw[k : k + length]
            if window in seen:
                gone[k : k + length] = [True] * length
            seen.add(window)
        runs = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        out[doc_id] = (bytes(b for b, g in zip(raw, gone, strict=True) if not g), sum(gone), runs)
    return out


def test_suffixes_in_order():
    draw = random.Random(1)
    for _ in range(150):
        letters = b"ab\x00\xf4"[: draw.randint(1, 4)]
        parts = [bytes(draw.choices(letters, k=draw.randint(0, 40))) for _ in range(draw.randint(1, 6))]
        text = join_strings(parts)[0]
        raw = text.tobytes()
        assert suffix_array(text, 300).tolist() == sorted(range(len(raw)), key=lambda k: raw[k:])


def test_cut_matches_brute_force(spark):
    """Made-up texts with shared passages, copies, overlaps and long runs."""
    draw = random.Random(5)
    write = lambda n: "".join(draw.choices("abcdefgh é\n", k=n))
    passages = [write(draw.randint(95, 400)) for _ in range(12)]
    rows = []
    for k in range(120):
        bits = [write(draw.randint(0, 150)) if draw.random() < 0.5 else draw.choice(passages) for _ in range(draw.randint(0, 5))]
        rows.append((k * 7 - 20, "".join(bits)))
    rows += [(5000 + k, "x" * n) for k, n in enumerate((99, 100, 101, 350))]
    rows += [(6000, None), (6001, ""), (6002, "ab" * 200), (6003, rows[3][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in cut_repeats(docs).collect()}
    assert found == _expected(rows, 100)


def test_odd_rows(spark):
    long = "".join(random.Random(2).choices("abcdefgh", k=150))
    rows = [(None, long, 1), (4, long, 2), (4, long, 3), (9, long, 4), (9, "short", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    found = sorted((r.doc_id or 0, r.n_removed) for r in cut_repeats(docs).collect())
    assert found == [(0, 0), (4, 0), (4, 0), (9, 0), (9, 150)]
    assert cut_repeats(docs.limit(0)).count() == 0
