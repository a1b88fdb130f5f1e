"""Repeated runs of words against trying every period at every word."""

from __future__ import annotations

import random

import pytest

from sellwise.llm.periodic_runs import find_runs, repeated_runs, run_report, without_repetitions


def _plain(words, min_words, min_periods):
    found = []
    for period in range(1, len(words) // min_periods + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            end = at + period
            smaller = any(period % p == 0 and all(words[k] == words[k + p] for k in range(start, end - p)) for p in range(1, period))
            if end - start >= max(min_words, min_periods * period) and not smaller:
                found.append((start, end - start, period))
            at += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_plain_search():
    draw, total = random.Random(3), 0
    for _ in range(1500):
        words = []
        for _ in range(draw.randint(0, 6)):
            unit = [draw.choice("abc" if draw.random() < 0.8 else "ab") for _ in range(draw.randint(1, draw.choice((3, 9, 40))))]
            words += (unit * 9)[: draw.randint(0, len(unit) * draw.randint(1, 7))]
            words += [draw.choice("abcdefgh") for _ in range(draw.randint(0, 5))]
        bounds = draw.choice(((24, 3), (6, 3), (10, 4), (2, 3), (24, 5)))
        expected = _plain(words, *bounds)
        total += len(expected)
        assert find_runs(words, *bounds) == expected
    assert total > 1000


def test_long_texts_take_time_in_proportion():
    assert find_runs(["x"] * 300_000) == [(0, 300_000, 1)]
    assert find_runs([str(k % 70_001) for k in range(300_000)]) == [(0, 300_000, 70_001)]
    assert find_runs([str(k) for k in range(300_000)]) == []


def test_too_few_periods_are_refused():
    with pytest.raises(ValueError, match="three periods"):
        find_runs(["a"] * 30, 24, 2)


def test_repetitions_go_and_first_periods_stay():
    words = ["x", *"abc" * 9, "y"]
    assert "".join(without_repetitions(words, find_runs(words))) == "xabcy"


def test_report_of_odd_rows(spark):
    texts = [None, "", "  \n", "no runs here", "go " * 30, "go " * 30, "a b c " * 12 + "end"]
    docs = spark.createDataFrame([(k or None, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = repeated_runs(docs)
    by_text = sorted((len(r.runs), r.collapsed) for r in found.collect())
    assert by_text == [(0, ""), (0, ""), (0, ""), (0, "no runs here"), (1, "a b c end"), (1, "go"), (1, "go")]
    rows = {r.doc_id: r for r in run_report(found).collect()}
    assert (rows[4].start, rows[4].length, rows[4].period, rows[4].exponent_milli) == (0, 30, 1, 30000)
    assert (rows[6].start, rows[6].length, rows[6].period, rows[6].exponent_milli) == (0, 24, 2, 12000)
    assert rows[3].n_runs == 0 and rows[3].start is None and rows[3].exponent_milli is None
    assert repeated_runs(docs.limit(0)).count() == 0


def test_best_run_holds_its_period_most_often_then_comes_first(spark):
    words = [*"ab" * 12, "x", *"cd" * 12, "y", *"efg" * 8]
    docs = spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")
    (row,) = run_report(repeated_runs(docs)).collect()
    assert (row.n_runs, row.start, row.period) == (3, 0, 2)
