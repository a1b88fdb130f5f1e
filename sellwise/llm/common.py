"""What several text jobs share: staging, grouped batches, components.

Python tasks here work on Arrow batches. ``whole_groups`` regroups the batches
of a partition sorted by a key, so that a task holds a few groups at a time
and never its whole partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellwise.session import fresh_path, shuffle_partitions

__all__ = ["components", "join_labels", "read", "shuffle_partitions", "stage", "whole_groups"]


_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_MOST_BYTES = 4 << 20


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Table ``name`` under the folder or URI ``base``.

    Texts differ in length, so from here on the session hands rows to Python in
    batches of 4 MiB at most, or fewer where it is set so."""
    now = spark.conf.get(_BATCH_BYTES).lower().removesuffix("b")
    if not now.isdigit() or not 0 < int(now) <= _MOST_BYTES:
        spark.conf.set(_BATCH_BYTES, str(_MOST_BYTES))
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and read it back.

    Later steps then start from files that outlive any executor, and what
    made them runs once."""
    spark = df.sparkSession
    path = fresh_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, enough: int) -> Iterator[pa.Table]:
    """Tables of at least ``enough`` bytes (the last may be smaller) that never
    split the rows of one ``key``; the batches come sorted by it."""
    waiting: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        size += batch.nbytes
        if size < enough:
            continue
        table = pa.Table.from_batches(waiting).combine_chunks()
        keys = table.column(key).to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if not len(cuts):
            continue
        per_row = max(1, size // len(keys))
        begin = 0
        for cut in [*cuts[np.unique(np.searchsorted(cuts, np.arange(enough // per_row, cuts[-1], max(1, enough // per_row))))], cuts[-1]]:
            if cut > begin:
                yield table.slice(begin, cut - begin)
                begin = cut
        waiting = table.slice(begin).combine_chunks().to_batches()
        size = sum(x.nbytes for x in waiting)
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()


def join_labels(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For items 0 to n-1 and links between them, the least item that each is
    connected with."""
    label = np.arange(n)
    while len(left):
        least = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, left, least)
        np.minimum.at(label, right, least)
        np.minimum.at(label, before, label)  # tell the item that a label points at
        label = label[label]
        if np.array_equal(before, label):
            break
    return label


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (a, b): ``node``, ``component`` (its
    least node), for every node of an edge between two nodes.

    Alternates two star operations until nothing changes. Both send only the
    least neighbour of each node around, so a node of very high degree costs
    one partial minimum for each task. Rows with a null end are ignored."""
    edges = stage(edges.select("a", "b").where("a != b").distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lower, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stage(small.where("a != b").union(lower.select("a", F.col("m").alias("b"))).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
