"""Near-duplicate documents by min-max hashing of word shingles.

Each of ``PERMUTATIONS`` permutations gives both the least and the greatest
member of a document's shingle set, so the signature has twice as many values
as hash evaluations. Documents that agree on a band of values meet in a
bucket, where full signatures are compared; the clusters that remain are
checked on the documents' full shingle sets, so only true links count.

How hot groups stay small:

* Documents with equal sets are one class, found by a partial aggregation.
* A large bucket or cluster is dealt out in chunks that share a few members
  (pivots), which finds most links of a group of copies.
* Links between two chunks are found by rare shingles: put in one order, rarest
  first, two linked sets always share a member near their start. Pages that
  have only a template in common share none there, so they never meet.

Rows without text or words link with nothing. Rows without a ``doc_id`` are
returned unlinked. Rows that repeat a ``doc_id`` count as one document, with
the largest of their shingle sets. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellwise.llm.common import components, join_labels, read, shuffle_partitions, stage, whole_groups
from sellwise.llm.shingles import mix, shingle_sets, similar

PERMUTATIONS = 60
ROWS_PER_BAND = 5  # 24 bands: a pair at 0.8 is missed once in 14,000
CHUNK = 64
PIVOTS = 4
BLOCK = 1000  # documents with one rare shingle that are compared at a time
SLOTS = 1 << 18  # counters that tell rare shingles from common ones
SLACK = 0.2  # five standard errors of a 120-value estimate near 0.8

_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _signature(members: np.ndarray) -> np.ndarray:
    """Least and greatest value of a set under each permutation."""
    low = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, dtype=np.uint64)
    high = np.zeros(PERMUTATIONS, dtype=np.uint64)
    for k in range(0, len(members), 512):
        dealt = _FACTORS[:, None] * members[None, k : k + 512]
        np.minimum(low, dealt.min(axis=1), out=low)
        np.maximum(high, dealt.max(axis=1), out=high)
    return np.concatenate((low, high))


def _features(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                sets = shingle_sets(batch.column("text").to_pylist(), width)
                values = np.array([_signature(s) for s in sets])
                bands = values.reshape(len(sets), -1, ROWS_PER_BAND)
                key = np.tile(np.arange(bands.shape[1], dtype=np.uint64), (len(sets), 1))
                for k in range(ROWS_PER_BAND):
                    key = mix(key + bands[:, :, k])
                sums = [[int(mix(s + np.uint64(k)).sum(dtype=np.uint64)) for s in sets] for k in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        *(pa.array(np.array(s, dtype=np.uint64).view(np.int64)) for s in sums),
                        pa.ListArray.from_arrays(
                            np.arange(0, key.size + 1, key.shape[1], dtype=np.int32), key.ravel().view(np.int64)
                        ),
                        pa.array([v.tobytes() for v in mix(values).astype(np.uint8)], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "sum_a", "sum_b", "bands", "signature"],
                )

    return run


_FEATURES = "doc_id long, n_shingles long, sum_a long, sum_b long, bands array<long>, signature binary"


def _dealt(members: DataFrame, group: str) -> DataFrame:
    """Members of each group with the ``chunk`` they are compared in. Groups
    over ``CHUNK`` members are split; their first ``PIVOTS`` join every chunk."""
    sized = members.groupBy(group).agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    large = sized.where(F.col("n") > CHUNK)
    chunks = F.ceil(F.col("n") / CHUNK).cast("int")
    dealt = members.join(sized.where("n > 1"), group)
    own = F.when(F.col("n") <= CHUNK, 0).otherwise(F.pmod(F.xxhash64("doc_id", group), chunks))
    pivots = (
        members.join(large, group)
        .groupBy(group)
        .agg(*[F.min_by("doc_id", F.xxhash64("doc_id", F.lit(k))).alias(f"p{k}") for k in range(PIVOTS)], F.first("n").alias("n"))
        .select(group, F.explode(F.array(*[f"p{k}" for k in range(PIVOTS)])).alias("doc_id"), F.sequence(F.lit(0), chunks - 1).alias("c"))
        .select(group, "doc_id", F.explode("c").alias("chunk"))
    )
    return dealt.select(group, "doc_id", own.cast("int").alias("chunk")).union(
        pivots.select(group, "doc_id", F.col("chunk").cast("int"))
    ).distinct()


def _pairs(group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of rows with an equal ``group``, which is sorted and has few
    rows of each."""
    left, right = [], []
    here = np.arange(len(group))
    for step in range(1, len(group)):
        here = here[here + step < len(group)]
        here = here[group[here] == group[here + step]]
        if not len(here):
            break
        left.append(here)
        right.append(here + step)
    none = np.empty(0, dtype=np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _alike(percent: int):
    """Links rows of a group whose signatures may belong to a true link."""
    need = (percent / 100 - SLACK) * 2 * PERMUTATIONS

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell", 1 << 20):
            ids = table.column("doc_id").to_numpy()
            signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), dtype=np.uint8).reshape(len(ids), -1)
            left, right = _pairs(table.column("cell").to_numpy())
            close = [
                np.count_nonzero(signatures[left[k : k + 50_000]] == signatures[right[k : k + 50_000]], axis=1) >= need
                for k in range(0, len(left), 50_000)
            ]
            close = np.concatenate([np.empty(0, dtype=bool), *close])
            yield _links(ids, join_labels(len(ids), left[close], right[close]))

    return run


def _links(ids: np.ndarray, label: np.ndarray) -> pa.RecordBatch:
    other = ids != ids[label]
    return pa.RecordBatch.from_arrays([pa.array(ids[other]), pa.array(ids[label][other])], ["a", "b"])


def _confirmed(percent: int, width: int):
    """Links rows of a group by their full sets. Rows that are already
    connected need no comparison."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell", 1 << 21):
            ids, cell = table.column("doc_id").to_numpy(), table.column("cell").to_numpy()
            sets = shingle_sets(table.column("text").to_pylist(), width)
            root = list(range(len(ids)))

            def top(k: int) -> int:
                while root[k] != k:
                    root[k] = root[root[k]]
                    k = root[k]
                return k

            bounds = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1], [True])))
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                for i in range(a + 1, b):
                    for j in range(a, i):
                        p, q = top(i), top(j)
                        if p != q and similar(sets[i], sets[j], percent):
                            root[max(p, q)] = min(p, q)
            yield _links(ids, np.array([top(k) for k in range(len(ids))], dtype=np.int64))

    return run


def _in_cells(rows: DataFrame, group: str, extra: list[str]) -> DataFrame:
    """Each (group, chunk) in one task, its rows side by side."""
    n = shuffle_partitions(rows.sparkSession)
    cells = rows.select(F.xxhash64(group, "chunk").alias("cell"), "doc_id", *extra)
    return cells.repartition(n, "cell").sortWithinPartitions("cell")


def _tally(width: int):
    """How many documents hold a shingle of each slot."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            for members in shingle_sets(batch.column("text").to_pylist(), width):
                np.add.at(seen, members % np.uint64(SLOTS), 1)
        slot = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(seen[slot])], ["slot", "n"])

    return run


def _rarest(usual: np.ndarray, percent: int, width: int):
    """The rarest shingles of each document. Of two linked sets, the larger has
    one of the smaller's ``first`` shingles among all that are returned here."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                sets = shingle_sets(batch.column("text").to_pylist(), width)
                size = np.array([len(s) for s in sets])
                taken = size + percent * size // -100 + 1
                first = size + 2 * percent * size // -(100 + percent) + 1
                rare = [s[np.lexsort((s, usual[s % np.uint64(SLOTS)]))[:n]] for s, n in zip(sets, taken, strict=True)]
                row = np.repeat(np.arange(len(sets)), [len(r) for r in rare])
                place = np.concatenate([np.arange(len(r)) for r in rare])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate(rare).view(np.int64)),
                        *(batch.column(c).take(pa.array(row)) for c in ("doc_id", "part")),
                        pa.array(size[row]),
                        pa.array(place),
                        pa.array(place < first[row]),
                    ],
                    ["shingle", "doc_id", "part", "size", "place", "first"],
                )

    return run


def _meetings(percent: int):
    """Pairs of documents of different parts that may be linked, of each cell.
    If its shingle is the first that two sets share, what follows in both must
    suffice for a link."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell", 1 << 20):
            cell, ids, part, size, place, block = (table.column(c).to_numpy() for c in ("cell", "doc_id", "part", "size", "place", "block"))
            left_over = size - place
            first = table.column("first").to_numpy(zero_copy_only=False)
            within = table.column("within").to_numpy(zero_copy_only=False)
            bounds = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1], [True])))
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                short = a + np.flatnonzero(first[a:b])
                fits = (size[short, None] <= size[a:b]) & (percent * size[a:b] <= 100 * size[short, None]) & (part[short, None] != part[a:b])
                most = np.minimum(left_over[short, None], left_over[a:b])
                fits &= (100 + percent) * most >= percent * (size[short, None] + size[a:b])
                if not within[a]:
                    fits &= block[short, None] != block[a:b]
                left, right = np.nonzero(fits)
                left, right = ids[short[left]], ids[a + right]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(left, right)), pa.array(np.maximum(left, right))], ["a", "b"])

    return run


def _linked(percent: int, width: int):
    """The pairs whose full sets are linked."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                left, right = (shingle_sets(batch.column(c).to_pylist(), width) for c in ("text_a", "text_b"))
                kept = pa.array([similar(x, y, percent) for x, y in zip(left, right, strict=True)], pa.bool_())
                yield batch.select(["a", "b"]).filter(kept)

    return run


def _links_between(crowd: DataFrame, percent: int, width: int) -> DataFrame:
    """All links (a, b) between documents of ``crowd`` (doc_id, part, text) whose
    ``part`` differs."""
    n = shuffle_partitions(crowd.sparkSession)
    usual = np.zeros(SLOTS, dtype=np.int64)
    tally = crowd.select("text").mapInArrow(_tally(width), "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    usual[tally.column("slot").to_numpy()] = tally.column("n").to_numpy()
    rare = stage(crowd.mapInArrow(_rarest(usual, percent, width), "shingle long, doc_id long, part long, size long, place long, first boolean"), "rare-shingles")
    shared = (
        rare.groupBy("shingle")
        .agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.min("part").alias("p"), F.max("part").alias("q"), F.max("first").alias("any"))
        .where("p != q and any")
        .select("shingle", "blocks")
    )
    dealt = rare.join(shared, "shingle").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    cells = dealt.withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.xxhash64("shingle", F.least("block", "facing"), F.greatest("block", "facing")).alias("cell"),
        "doc_id", "part", "size", "place", "first", "block", (F.col("block") == F.col("facing")).alias("within"),
    )
    pairs = cells.repartition(n, "cell").sortWithinPartitions("cell").mapInArrow(_meetings(percent), "a long, b long").distinct()
    texts = crowd.select("doc_id", "text")
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.mapInArrow(_linked(percent, width), "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (the least ``doc_id`` reachable
    by links) and ``kept`` (whether that is the document itself) for each
    document. Two documents are linked if 100 * intersection >= percent *
    union for their sets of ``width``-word shingles."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    rows = stage(texts.mapInArrow(_features(width), _FEATURES), "signatures")
    one = rows.where("doc_id is not null").groupBy("doc_id").agg(F.max(F.struct("n_shingles", "sum_a", "sum_b")).alias("s"))
    classes = stage(
        one.join(
            one.where("s.n_shingles > 0").groupBy("s").agg(F.min("doc_id").alias("head")), "s", "left"
        ).select("doc_id", "s.n_shingles", F.coalesce("head", "doc_id").alias("head")),
        "classes",
    )
    heads = rows.where("n_shingles > 0").join(classes.where("doc_id = head").select("doc_id", "n_shingles"), ["doc_id", "n_shingles"], "left_semi")

    # Most buckets hold one document. Without them, what follows is small.
    every = heads.select("doc_id", F.explode("bands").alias("bucket"))
    met = every.groupBy("bucket").count().where("count > 1").select("bucket")
    buckets = stage(every.join(met, "bucket").select("doc_id", "bucket"), "buckets")
    near = _dealt(buckets, "bucket").join(heads.select("doc_id", "signature"), "doc_id")
    maybe = _in_cells(near, "bucket", ["signature"]).mapInArrow(_alike(percent), "a long, b long")
    clusters = stage(components(maybe).withColumnRenamed("node", "doc_id"), "clusters")

    crowded = buckets.join(buckets.groupBy("bucket").count().where(F.col("count") > CHUNK), "bucket").select(F.col("bucket").alias("place"), "doc_id")
    large = clusters.groupBy("component").count().where(F.col("count") > CHUNK)
    crowded = stage(crowded.union(clusters.join(large, "component").select("component", "doc_id")), "crowded")
    held = stage(texts.join(clusters.select("doc_id").union(crowded.select("doc_id")).distinct(), "doc_id"), "cluster-texts")
    cells = _dealt(clusters, "component").join(held, "doc_id")
    links = stage(_in_cells(cells, "component", ["text"]).mapInArrow(_confirmed(percent, width), "a long, b long"), "links")
    found = components(links)

    # Where a crowded place is not yet one group, links may be missing.
    part = F.coalesce("component", "doc_id").alias("part")
    parts = crowded.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("place", "doc_id", part)
    mixed = parts.groupBy("place").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p != q").select("place")
    crowd = stage(parts.join(mixed, "place").select("doc_id", "part").distinct(), "crowd")
    if not crowd.isEmpty():
        found = components(links.union(_links_between(crowd.join(held, "doc_id"), percent, width)))

    linked = classes.join(found.select(F.col("node").alias("head"), "component"), "head", "left")
    component = F.coalesce("component", "head")
    unnamed = rows.where("doc_id is null").select("doc_id", "n_shingles", F.lit(None).cast("long"), F.lit(True))
    return linked.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")).union(unnamed)


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` on four-word shingles."""
    return near_duplicates(read(spark, base, "documents"), percent=80, width=4)


def drop_near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """``docs`` with one document of each near-duplicate group. Of rows that
    repeat a ``doc_id`` one stays; rows without one all stay."""
    gone = near_duplicates(docs, percent, width).where("not kept").select("doc_id")
    named = docs.where("doc_id is not null").join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.select(*docs.columns).union(docs.where("doc_id is null"))
