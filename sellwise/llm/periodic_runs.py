"""Stretches of a text that repeat the same few words over and over.

A run is a stretch of words with a smallest period: words that far apart are
the same, all along, and no neighbouring word goes on that way. It counts when it
is long enough and holds its period often enough. ``repeated_runs`` finds
all runs of each text and the text without their repetitions.

Words one period apart agree over all of a run but its last period. So a run
with a period in some range must hold two equal stretches of words, one period
apart, of a length that the range guarantees. For each range of periods:

1. Index the stretches of the guaranteed length by their content and pair each
   with its next occurrence. The ranges are chosen so that the guaranteed length
   is no less than any period in them; the next occurrence within a run is
   then exactly one period on, and pairs stay fewer than words.
2. Extend a pair to both sides while words one period apart agree. A table
   holds how far each distance is covered, so pairs within a run already found
   are passed over.

The work on a text takes time in proportion to its words, times the logarithm of
its length. Texts do not meet, so nothing is shuffled.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_PERIODS = 3
WORD = r"[^\x20\x09-\x0D]+"
_ROWS_OUT = 500
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def find_runs(words: Sequence[str], min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of at least ``min_words`` words and
    ``min_periods`` (3 or more) periods, by start, then period."""
    if min_periods < 3:
        raise ValueError("runs must hold at least three periods")
    if len(words) < min_words:
        return []
    numbers: defaultdict[str, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    text = [numbers[word] for word in words]
    names, named = np.array(text), 1  # equal stretches of ``named`` words have equal names
    runs, least = [], 1
    while min_periods * least <= len(text):
        overlap = min(max(min_words, min_periods * p) - p for p in range(least, least + min_words))
        while 2 * named <= overlap and len(names) > named:
            names = _pair_names(names, named)
            named *= 2
        if len(text) < overlap + least or names.max() == len(names) - 1:
            break  # no stretch of this length, or of any greater one, occurs twice
        runs += _runs_of(text, _pair_names(names, overlap - named), least, overlap, min_words, min_periods)
        least = overlap + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _pair_names(names: np.ndarray, apart: int) -> np.ndarray:
    """Numbers from 0 for the pairs of names that stand ``apart``."""
    keys = names[: len(names) - apart] * (int(names.max()) + 1) + names[apart:]
    return np.unique(keys, return_inverse=True)[1]


def _runs_of(text: list[int], names: np.ndarray, least: int, greatest: int, min_words: int, min_periods: int) -> Iterator[tuple[int, int, int]]:
    """Runs with a period from ``least`` to ``greatest``."""
    order = np.argsort(names, kind="stable")
    lags = np.diff(order)
    near = np.flatnonzero((np.diff(names[order]) == 0) & (lags >= least) & (lags <= greatest))
    seeds = order[near]
    in_order = np.argsort(seeds)
    covered: dict[int, int] = {}  # by distance, the word up to which pairs were extended
    for seed, lag in zip(seeds[in_order].tolist(), lags[near][in_order].tolist(), strict=True):
        if covered.get(lag, 0) > seed:
            continue
        start, end = seed, seed + lag
        while start and text[start - 1] == text[start - 1 + lag]:
            start -= 1
        while end < len(text) and text[end] == text[end - lag]:
            end += 1
        covered[lag] = end - lag
        if end - start >= max(min_words, min_periods * lag):
            yield start, end - start, lag


def without_repetitions(words: Sequence[str], runs: Iterable[tuple[int, int, int]]) -> list[str]:
    """``words`` without those that some run holds after its first period."""
    keep = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return [words[k] for k in np.flatnonzero(keep)]


def _find(min_words: int, min_periods: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = re.compile(WORD).findall
        for batch in batches:
            for k in range(0, batch.num_rows, _ROWS_OUT):
                some = batch.slice(k, _ROWS_OUT)
                found, collapsed = [], []
                for text in some.column("text"):
                    words = split(text.as_py() or "")
                    runs = find_runs(words, min_words, min_periods)
                    found.append([dict(zip(("start", "length", "period"), x, strict=True)) for x in runs])
                    collapsed.append(" ".join(without_repetitions(words, runs) if runs else words))
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), pa.array(found, pa.list_(_RUN)), pa.array(collapsed, pa.string())], ["doc_id", "runs", "collapsed"])

    return run


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, its ``runs`` (``start``, ``length`` and
    ``period`` in words, numbered from 0) and ``collapsed``, its words without
    repetitions, one space apart.

    A null or empty text has no runs and an empty ``collapsed``. Rows are handled
    one by one, so repeated ones give repeated results; columns other than
    ``doc_id`` and ``text`` are not read."""
    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_find(min_words, min_periods), schema)


def run_report(found: DataFrame) -> DataFrame:
    """One row for each row of ``repeated_runs``: the number of runs, the run that
    holds its period most often (ties: the first, then the shortest period), and
    digests of all runs and of the collapsed text."""
    # Exact order: a / b > c / d where a * d > c * b.
    best = F.aggregate(
        "runs",
        F.get("runs", F.lit(0)),
        lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a),
    )
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
