"""Toxicity scores from weak supervision.

1. *Signs.* Words and word beginnings that labelled toxic documents hold far
   more often than others, so inflected forms not yet seen count too. A beginning
   that several words of a text share is a sign of its own: it tells a text that
   keeps to a subject from one that touches it.
2. *Voters.* Signs are dealt by stem to ``LEXICONS`` lexicon voters; a general
   list of insults and two patterns (censored words, shouting) vote as well.
3. *Label model.* A generative model of a hidden class and the votes it causes
   estimates each voter's accuracy by expectation maximisation, over how often
   each combination of votes occurs in the corpus. Voters whose votes depend
   on each other within a class are then modelled jointly.
4. *Classifier.* A logistic regression over signs and voters learns the label
   model's posteriors. It gives the score.

Labels of rows for which ``held_out`` is true are never read. Null texts count
as empty. A document labelled more than once counts as toxic if one label says
so. Without labels of both classes, only the general list counts.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellwise.llm.common import read, stage

SAMPLE = 20_000  # labelled documents, taken by hash, that signs are chosen from
SIGNS = 1_000
MIN_SHARE = 0.01  # of toxic documents that a sign occurs in
LEXICONS = 10
THRESHOLD = 0.3
INSULTS = frozenset(
    "bastard bitch clown creep disgusting dumb dumbass filth freak garbage idiot imbecile jerk loser moron pathetic pig "
    "retard scum slut stupid trash ugly vermin whore worthless".split()
)
_WORD = re.compile(r"[^\W\d_]{4,}")
_CENSORED = re.compile(r"\b[a-z][*@#$]{2,}[a-z]")
_SHOUTED = re.compile(r"\b[A-Z]{4,}!")
_FIXED = ["@insults", "@censored", "@shouted"]
_LENIENT = 3  # nats below the ratio that chance gives one of all forms
_TIED = 0.2  # correlation within a class from which voters count as dependent

Weights = dict[str, float]


def held_out(doc_id: Column) -> Column:
    """The quarter of documents whose labels serve for testing only."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def _forms(word: str) -> list[str]:
    """What a sign can be: a beginning of four to six letters, or a whole word."""
    return [word[:4], *(word[:k] for k in (5, 6) if len(word) >= k), word + "$"]


def _shared(words: Iterable[str]) -> set[str]:
    """Beginnings of four letters that several of the different ``words`` have."""
    return {f"{stem}+" for stem, n in Counter(w[:4] for w in words).items() if n > 1}


def signs_of(text: str, signs: dict[str, set[str]]) -> list[str]:
    """The signs in ``text``; ``signs`` holds them by their first four letters."""
    words = set(_WORD.findall(text.lower()))
    known = [w for w in words if w[:4] in signs]
    found = {f for w in known for f in _forms(w) if f in signs[w[:4]]} | {f for f in _shared(known) if f in signs[f[:4]]}
    fixed = (not words.isdisjoint(INSULTS), _CENSORED.search(text), _SHOUTED.search(text))
    return sorted(found) + [name for name, hit in zip(_FIXED, fixed, strict=True) if hit]


def _by_stem(signs: Iterable[str]) -> dict[str, set[str]]:
    stems: dict[str, set[str]] = {}
    for sign in signs:
        stems.setdefault(sign[:4], set()).add(sign)
    return stems


def _count_forms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other documents of a task have each form."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            words = set(_WORD.findall((text or "").lower()))
            counts[toxic].update({f for w in words for f in _forms(w)} | _shared(words))
    forms = list(counts[1])  # a sign occurs in toxic documents; others need no row
    for k in range(0, len(forms), 50_000):
        some = forms[k : k + 50_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(some, pa.string()), *(pa.array([c[f] for f in some], pa.int64()) for c in counts)], ["form", "clean", "toxic"]
        )


def _faces(texts: pd.Series) -> pd.Series:
    """The least hashes of a text's word pairs by two functions. Near copies
    mostly share one of them, other texts neither. Texts without a pair count whole."""

    def least(text: str | None) -> list[int]:
        words = _WORD.findall((text or "").lower())
        pairs = {f"{a} {b}".encode() for a, b in zip(words, words[1:], strict=False)} or {(text or "").encode()}
        return [min(map(hashed, pairs)) for hashed in (zlib.crc32, lambda p: zlib.crc32(p[::-1]))]

    return texts.map(least)


def _choose_signs(docs: DataFrame, labels: DataFrame) -> list[str]:
    known = labels.orderBy(F.xxhash64("doc_id")).limit(SAMPLE)
    # Copies of one document would make signs of all its words.
    labelled = stage(
        docs.join(known, "doc_id").select("text", "toxic", F.pandas_udf(_faces, "array<long>")("text").alias("faces"))
        .withColumn("a", F.col("faces")[0]).withColumn("b", F.col("faces")[1])
        .dropDuplicates(["toxic", "a"]).dropDuplicates(["toxic", "b"]),
        "labelled",
    )
    sizes = {r.toxic: r.n for r in labelled.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return []
    forms = labelled.repartition(8, F.xxhash64("text")).mapInArrow(_count_forms, "form string, clean long, toxic long")
    total = stage(forms.groupBy("form").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "forms")
    prior = sizes[1] / (sizes[0] + sizes[1])
    n = F.col("toxic") + F.col("clean")
    # Log-likelihood ratio of a form's share of toxic documents against the prior.
    ratio = F.col("toxic") * F.log(F.col("toxic") / n / prior) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / n / (1 - prior))
    ).otherwise(0)
    chance = math.log(max(1, total.count())) - _LENIENT
    best = total.withColumn("ratio", ratio).where((F.col("toxic") >= MIN_SHARE * sizes[1]) & (F.col("toxic") > 2 * prior * n) & (F.col("ratio") > chance))
    return [r.form for r in best.orderBy(F.desc("ratio"), "form").limit(SIGNS).collect()]


def _voter(sign: str) -> int:
    return LEXICONS + _FIXED.index(sign) if sign in _FIXED else sum(map(ord, sign[:4])) % LEXICONS


def label_model(votes: np.ndarray, counts: np.ndarray, known: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of class 1 for each combination of ``votes`` (rows of 0 and
    1) that ``counts`` documents share; ``known`` is 0, 1, or -1 for unknown."""
    groups = [[k] for k in range(votes.shape[1])]
    posterior = np.where(known >= 0, known, np.where(votes.any(axis=1), 0.5, 0.05)).astype(float)
    for refined in (False, True):
        if refined:
            groups = _dependent(votes, counts, posterior)
        outcomes = [np.unique(votes[:, g], axis=0, return_inverse=True)[1].ravel() for g in groups]
        for _ in range(rounds):
            share = np.stack([counts * (1 - posterior), counts * posterior])
            odds = np.log((share[1].sum() + 1) / (share[0].sum() + 1)) * np.ones(len(votes))
            for outcome in outcomes:
                seen = np.stack([np.bincount(outcome, s) for s in share]) + 0.5
                rate = np.log(seen / seen.sum(axis=1, keepdims=True))
                odds += (rate[1] - rate[0])[outcome]
            posterior = np.where(known >= 0, known, 1 / (1 + np.exp(-np.clip(odds, -30, 30))))
    return posterior


def _dependent(votes: np.ndarray, counts: np.ndarray, posterior: np.ndarray) -> list[list[int]]:
    """Voters, with those together whose votes correlate within a class."""
    group = list(range(votes.shape[1]))
    for weight in (counts * posterior, counts * (1 - posterior)):
        if weight.sum() < 20:
            continue
        centred = votes - np.average(votes, axis=0, weights=weight)
        covariance = (centred * weight[:, None]).T @ centred / weight.sum()
        spread = np.sqrt(np.diag(covariance)) + 1e-9
        for i, j in np.argwhere(np.abs(covariance / np.outer(spread, spread)) > _TIED):
            if i < j and group[i] != group[j] and sum(g in (group[i], group[j]) for g in group) <= 3:
                group = [group[i] if g == group[j] else g for g in group]
    return [[k for k, g in enumerate(group) if g == name] for name in sorted(set(group))]


def fit(docs: DataFrame, labels: DataFrame) -> Weights:
    """Weights of signs, and of ``""`` (the bias), from ``labels`` (doc_id, toxic)
    that are not held out."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    named = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).where("doc_id is not null and toxic in (0, 1)")
    gold = named.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    signs = _choose_signs(docs, gold)
    if not signs:
        return {"": -4.0, "@insults": 5.0}
    stems = _by_stem(signs)
    find = F.pandas_udf(lambda texts: pd.Series([signs_of(t or "", stems) for t in texts]), "array<string>")
    found = docs.select("doc_id", find("text").alias("signs"))
    vote = F.pandas_udf(lambda found: pd.Series([sum({1 << _voter(n) for n in names}) for names in found], dtype="int32"), "int")
    seen = found.groupBy("doc_id", "signs").agg(F.count("*").alias("n")).join(gold, "doc_id", "left")
    rows = stage(seen.withColumn("votes", vote("signs")).withColumn("toxic", F.coalesce("toxic", F.lit(-1))), "signs")
    # At most three rows for each combination of the few voters.
    table = rows.groupBy("votes", "toxic").agg(F.sum("n").alias("n")).collect()
    bits = np.array([[r.votes >> k & 1 for k in range(LEXICONS + len(_FIXED))] for r in table])
    chance = label_model(bits, np.array([r.n for r in table], dtype=float), np.array([r.toxic for r in table]))
    posterior = spark.createDataFrame([(r.votes, r.toxic, float(p)) for r, p in zip(table, chance, strict=True)], "votes int, toxic int, p double")
    names = [*signs, *_FIXED]
    judged = rows.join(F.broadcast(posterior), ["votes", "toxic"]).groupBy("signs").agg(
        F.sum(F.col("n") * F.col("p")).alias("one"), F.sum(F.col("n") * (1 - F.col("p"))).alias("zero")
    )
    sides = F.explode(F.array(*[F.struct(F.lit(y).alias("label"), F.col(c).alias("weight")) for y, c in ((1.0, "one"), (0.0, "zero"))]))
    examples = judged.select("signs", sides.alias("side")).select("signs", "side.*").where("weight > 0")
    vectors = CountVectorizerModel.from_vocabulary(names, inputCol="signs", outputCol="features", binary=True)
    model = LogisticRegression(weightCol="weight", regParam=5e-5, standardization=False, maxIter=60).fit(vectors.transform(examples))
    return {"": float(model.intercept), **dict(zip(names, map(float, model.coefficients), strict=True))}



def score(text: str | Column, weights: Weights) -> Column:
    """Score from 0 to 1 of a text column."""
    stems = _by_stem(weights)
    of = lambda t: 1 / (1 + math.exp(-weights[""] - sum(weights.get(s, 0.0) for s in signs_of(t or "", stems))))
    return F.pandas_udf(lambda texts: pd.Series([of(t) for t in texts], dtype=float), "double")(text)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score of each of ``documents``, learned from ``labels``."""
    docs = read(spark, base, "documents")
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text", fit(docs, read(spark, base, "labels"))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score ``THRESHOLD`` or more."""
    return docs.where(score("text", fit(docs, labels)) < THRESHOLD)
