"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

from sellwise.llm import near_duplicates as module
from sellwise.llm.near_duplicates import drop_near_duplicates, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _shingles(text, width):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[k : k + width]) for k in range(len(words) - width + 1)}


def _expected(rows, width, percent=80):
    sets = {i: _shingles(t, width) for i, t in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def _texts():
    """Made-up words: copies with a few words changed, one group of them large."""
    draw = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    rows = []
    for size in (150, 5, 3, 2, 1, 1):
        base = draw.choices(words, k=120)
        for _ in range(size):
            copy = list(base)
            for _ in range(draw.randint(0, 5)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            rows.append(" ".join(copy))
    rows += [None, "", " \n ", "one two", "One  TWO", "É two", "é two", "one two three four", rows[0]]
    return [(k * 3 + 1, t) for k, t in enumerate(rows)]


def test_groups_match_all_pairs(spark):
    rows = _texts()
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == _expected(rows, 4)


def test_template_pages_are_not_compared_with_each_other(spark, monkeypatch):
    """Made-up pages with 80 % of their shingles from one template, and a few copies."""
    draw = random.Random(4)
    template = " ".join(f"t{k}" for k in range(163))
    own = [" ".join(f"p{k}x{j}" for j in range(37)) for k in range(600)]
    rows = [(k, f"{template} {text}") for k, text in enumerate(own)]
    copies = {700 + k: draw.randrange(600) for k in range(20)}
    rows += [(k, rows[of][1] + f" end{k}") for k, of in copies.items()]
    texts = []
    cells, between = module._in_cells, module._linked

    def counted(frame, *rest):
        texts.append(frame.count())
        return cells(frame, *rest)

    pairs = spark.sparkContext.accumulator(0)

    def counted_pairs(*settings):
        compare = between(*settings)

        def run(batches):
            for batch in batches:
                pairs.add(batch.num_rows)
                yield from compare([batch])

        return run

    monkeypatch.setattr(module, "_in_cells", counted)
    monkeypatch.setattr(module, "_linked", counted_pairs)
    found = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=4).collect()}
    assert found == {k: copies.get(k, k) for k, _ in rows}
    assert texts[-1] < 2 * len(rows) and pairs.value < len(rows)


def test_odd_rows(spark):
    rows = [(1, "a b c d e f", 0, 9), (1, "a b c d e f", 1, 9), (None, "a b c d e f", 2, 9), (2, "A b c d e f", 3, 9), (3, None, 4, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component int, n_shingles int")
    found = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert found == {(1, 1, True), (2, 1, False), (3, 3, True), (None, None, True)}
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in left.collect()) == [0, 1, 3]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).count() == 0 and drop_near_duplicates(docs).count() == 0


def test_buckets_of_one_document_go_no_further(spark, monkeypatch):
    """Made-up words: two near copies among texts that share nothing."""
    dealt, given = module._dealt, {}
    monkeypatch.setattr(module, "_dealt", lambda members, group: given.setdefault(group, members) and dealt(members, group))
    texts = [" ".join(f"w{k}x{n}" for n in range(60)) for k in range(8)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[3] + " more"])), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == {**{k: k for k in range(8)}, 8: 3}
    assert {r.doc_id for r in given["bucket"].collect()} == {3, 8}
