"""Near-duplicate embeddings against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from sellwise.llm import near_vectors
from sellwise.llm.near_vectors import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def _expected(rows, least=0.93):
    links = {i: set() for i, _, _ in rows}
    for i, a, la in rows:
        for j, b, lb in rows:
            if i < j and la == lb:
                a64, b64 = np.float32(a).astype(float), np.float32(b).astype(float)
                if a64 @ b64 / np.linalg.norm(a64) / np.linalg.norm(b64) >= least:
                    links[i].add(j)
                    links[j].add(i)
    group = {i: i for i in links}
    for _ in links:
        group = {i: min([group[i], *(group[j] for j in near)]) for i, near in links.items()}
    return {i: (len(near), group[i], group[i] == i) for i, near in links.items()}


def _found(spark, rows, schema=SCHEMA):
    found = near_duplicate_vectors(spark.createDataFrame(rows, schema)).collect()
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found}


def _rows():
    """Made-up vectors: lone ones, a group larger than a list, a chain that
    leaves it, and exact copies."""
    draw = np.random.default_rng(5)
    rows = [draw.normal(size=16) for _ in range(150)]
    centre = draw.normal(size=16)
    rows += [centre + draw.normal(size=16) * 0.15 for _ in range(60)]
    step = draw.normal(size=16)
    rows += [centre + step * 0.25 * k for k in range(1, 8)]
    rows += [rows[0], rows[0] * 3, rows[155]]
    order = draw.permutation(len(rows))
    return [(int(k) * 2 + 1, rows[at].astype(np.float32).tolist(), int(at % 7 == 0)) for k, at in enumerate(order)]


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 20)  # several blocks in a group
    rows = _rows()
    expected = _expected(rows)
    assert max(n for n, _, _ in expected.values()) > near_vectors.NEIGHBOURS
    assert _found(spark, rows) == expected


def test_odd_rows(spark):
    one = [1.0, 0.0, 0.5]
    rows = [
        (1, one, 1, 0), (2, one, 1, 0), (2, one, 1, 0), (3, one, None, 0), (4, None, 1, 0), (5, [0.0] * 3, 1, 0),
        (6, [1.0, None, 0.5], 1, 0), (7, [1.0, float("nan"), 0.5], 1, 0), (8, [float("inf"), 0.0, 0.5], 1, 0),
        (9, [], 1, 0), (10, [1.0, 0.0], 1, 0), (None, one, 1, 0), (11, one, 2, 0),
    ]
    found = _found(spark, rows, SCHEMA + ", component int")
    alone = {i: (0, i, True) for i in range(3, 12)}
    assert found == {1: (1, 1, True), 2: (1, 1, False), None: (0, None, True)} | alone


def test_empty_table(spark):
    assert _found(spark, []) == {}
