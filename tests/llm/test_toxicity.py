"""Toxicity scores on held-out documents. Words and insults are made up."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from sellwise.llm import toxicity as module
from sellwise.llm.toxicity import drop_toxic, fit, held_out, label_model, score


def _documents():
    draw = random.Random(6)
    words = ["".join(draw.choices("abdefgiklmnoprstu", k=7)) for _ in range(900)]
    insults = [stem + end for stem in ("vlorg", "snazz", "krump") for end in ("", "en", "ish", "ola")]
    rows = []
    for k in range(600):
        toxic = int(k % 5 == 0)
        text = draw.choices(words, k=40) + draw.sample(insults, 4) * toxic
        draw.shuffle(text)
        rows.append((k, " ".join(text), toxic))
    return rows


def test_held_out_documents(spark):
    rows = _documents()
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(None, None, "x"), (3, "", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (7, None)], "doc_id long, toxic int")
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("out"), score("text", fit(docs, labels)).alias("s")).collect()
    truth = {i: y for i, _, y in rows}
    tested = [(truth[r.doc_id], r.s >= 0.3) for r in found if r.out]
    assert len(tested) > 100 and sum(y == p for y, p in tested) >= 0.95 * len(tested)
    assert all(0 <= r.s <= 1 for r in found) and len(found) == len(rows) + 2
    assert drop_toxic(docs.limit(0), labels).count() == 0


def test_label_model_weighs_voters():
    draw = np.random.default_rng(2)
    truth = draw.random(4000) < 0.2
    rates = [(0.9, 0.02), (0.8, 0.05), (0.7, 0.05), (0.5, 0.5)]
    votes = np.stack([draw.random(4000) < np.where(truth, hit, false) for hit, false in rates], axis=1).astype(int)
    found = label_model(votes, np.ones(4000), np.full(4000, -1))
    assert np.mean((found > 0.5) == truth) > 0.95


def test_votes_share_the_workers_of_the_signs(spark, monkeypatch):
    """Functions that take single rows have Python workers of their own, which stay in memory."""
    stage, plans = module.stage, {}

    def planned(df, label):
        plans[label] = df._jdf.queryExecution().executedPlan().toString()
        return stage(df, label)

    monkeypatch.setattr(module, "stage", planned)
    rows = _documents()
    fit(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"), spark.createDataFrame([r[::2] for r in rows], "doc_id long, toxic int"))
    assert "ArrowEvalPython" in plans["signs"] and "BatchEvalPython" not in plans["signs"]
