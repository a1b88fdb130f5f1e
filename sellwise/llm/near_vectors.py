"""Near-duplicate embeddings by descent through a neighbour graph (NN-descent).

1. Vectors are sorted by the signs of random projections, several times over,
   and each takes its nearest neighbours from the rows around it.
2. Neighbours of a common neighbour are compared and better ones kept, until
   the lists hardly change.
3. A list whose last entry is still a link is saturated: there may be more
   links than it holds. Its members join the vector's group, and the search
   goes on for neighbours outside the group, so the list has room again.
4. A bounded sample of vectors is compared with all others. If a link between
   two groups was missed, the search resumes.
5. Within each group every vector is compared with every other, in blocks and
   in double precision. Only counts and spanning links leave a task.

Steps 1 to 4 use vectors rounded to a byte a component; ``SLACK`` covers the
rounding. No step holds more than a slice or two blocks in memory, however
many vectors are alike.

Only vectors of equal, non-null label and equal length are compared. Vectors
that are null, empty or zero, or hold a null or non-finite component, link with
nothing. Rows that repeat a ``vec_id`` count as one vector; rows without one
are returned unlinked. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellwise.llm.common import components, join_labels, read, shuffle_partitions, stage, whole_groups

NEIGHBOURS = 8
ORDERS = 6  # sorted orders that a search starts from
SLICE = 256  # rows compared with each other at a time
SETTLED = 0.1  # a search ends when fewer of its list entries are new
SLACK = 0.02
AUDITED = 2000  # vectors in the sample that is compared with all others
BLOCK = 2000

_POINT = ["vec_id", "area", "family", "code"]


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _codes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each vector rounded to bytes."""
    for batch in batches:
        codes = []
        for row in batch.column("embedding"):
            vector = np.asarray(row.values, dtype=np.float64)
            codes.append(np.rint(vector / np.abs(vector).max() * 127).astype(np.int8).tobytes())
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("vec_id", "area", "copies")), pa.array(codes, pa.binary()), batch.column("embedding")],
            ["vec_id", "area", "copies", "code", "embedding"],
        )


def _read_codes(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and unit vectors of the codes of each length."""
    codes = column.to_pylist()
    lengths = np.array([len(c) for c in codes])
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        rows = np.frombuffer(b"".join(codes[k] for k in at), dtype=np.int8).reshape(len(at), -1).astype(np.float32)
        yield at, rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _signs(seed: int):
    """Adds ``ORDERS`` sort keys, each the signs of 63 random projections."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.int64(1) << np.arange(63, dtype=np.int64)
        for batch in batches:
            keys = np.zeros((batch.num_rows, ORDERS), dtype=np.int64)
            for at, unit in _read_codes(batch.column("code")):
                planes = np.random.default_rng([seed, unit.shape[1]]).standard_normal((unit.shape[1], 63 * ORDERS), dtype=np.float32)
                keys[at] = ((unit @ planes) > 0).reshape(len(at), ORDERS, 63) @ weights
            lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, ORDERS, dtype=np.int32), keys.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "keys"])

    return run


def _nearest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each vector its nearest ones in the same slice of rows, if nearer
    than ``least`` and of another family."""
    for whole in batches:
        for begin in range(0, whole.num_rows, SLICE):
            batch = whole.slice(begin, SLICE)
            ids, first = np.unique(batch.column("vec_id").to_numpy(), return_index=True)
            batch = batch.take(pa.array(first))
            area, family = batch.column("area").to_numpy(), batch.column("family").to_numpy()
            least = batch.column("least").to_numpy()
            for at, unit in _read_codes(batch.column("code")):
                near = unit @ unit.T
                near[(area[at, None] != area[at]) | (family[at, None] == family[at])] = -2
                k = min(NEIGHBOURS, len(at))
                best = np.argpartition(-near, k - 1, axis=1)[:, :k]
                score = np.take_along_axis(near, best, axis=1)
                row, column = np.nonzero(score > np.maximum(least[at], -1.5)[:, None])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[at[row]]), pa.array(ids[at[best[row, column]]]), pa.array(score[row, column])],
                    ["vec_id", "other", "score"],
                )


def _side_by_side(rows: DataFrame, *order: str) -> DataFrame:
    """Nearest neighbours among rows next to each other in the given order.
    Ranges of it split a value that many rows share."""
    ranged = rows.repartitionByRange(shuffle_partitions(rows.sparkSession), *order).sortWithinPartitions(*order)
    return ranged.select(*_POINT, "least").mapInArrow(_nearest, "vec_id long, other long, score float")


def _lists(found: DataFrame) -> DataFrame:
    """The best ``NEIGHBOURS`` of each vector: ``near``, nearest first."""
    best = found.groupBy("vec_id", "other").agg(F.max("score").alias("score"), F.max("old").alias("old"))
    entries = F.sort_array(F.collect_list(F.struct("score", "other", "old")), asc=False)
    return best.groupBy("vec_id").agg(F.slice(entries, 1, NEIGHBOURS).alias("near"))


def _descend(points: DataFrame, seed: int) -> DataFrame:
    """Neighbour lists of ``points`` outside each one's family."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in points.schema) + ", keys array<long>"
    starts = points.mapInArrow(_signs(seed), schema).select(*_POINT, F.posexplode("keys").alias("turn", "key"), F.lit(-2.0).cast("float").alias("least"))
    lists = stage(_lists(_side_by_side(starts, "turn", "area", "key", "vec_id").withColumn("old", F.lit(False))), "neighbours")
    while True:
        edges = lists.select("vec_id", F.explode("near").alias("n")).select("vec_id", "n.other", "n.score")
        last = F.when(F.size("near") == NEIGHBOURS, F.element_at("near", -1)["score"]).otherwise(-2.0).cast("float")
        members = points.join(lists.select("vec_id", last.alias("least")), "vec_id")
        places = (
            edges.select(F.col("vec_id").alias("centre"), F.col("other").alias("vec_id"))
            .union(edges.select(F.col("other").alias("centre"), "vec_id"))
            .union(lists.select(F.col("vec_id").alias("centre"), "vec_id"))
        )
        better = _side_by_side(places.join(members, "vec_id"), "centre", "vec_id").withColumn("old", F.lit(False))
        lists = stage(_lists(edges.withColumn("old", F.lit(True)).union(better)), "neighbours")
        entries, old = lists.select(
            F.sum(F.size("near")), F.sum(F.size(F.filter("near", lambda n: n["old"])))
        ).first()
        if not entries or entries - old <= SETTLED * entries:
            return lists


def _missed(points: DataFrame, least: float, seed: int) -> DataFrame:
    """Links between families (a, b) that a sample of ``AUDITED`` vectors has
    with any other vector."""
    sample = points.select(*_POINT).orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id").limit(AUDITED).toArrow()
    ids, area, family = (sample.column(c).to_numpy() for c in _POINT[:3])
    probes = {unit.shape[1]: (at, unit) for at, unit in _read_codes(sample.column("code"))}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 1000):
                batch = whole.slice(begin, 1000)
                own, own_area, own_family = (batch.column(c).to_numpy() for c in _POINT[:3])
                for at, unit in _read_codes(batch.column("code")):
                    if unit.shape[1] not in probes:
                        continue
                    to, probe = probes[unit.shape[1]]
                    row, column = np.nonzero(unit @ probe.T >= least)
                    row, column = at[row], to[column]
                    new = (own_area[row] == area[column]) & (own_family[row] != family[column])
                    yield pa.RecordBatch.from_arrays([pa.array(own[row[new]]), pa.array(ids[column[new]])], ["a", "b"])

    return points.select(*_POINT).mapInArrow(run, "a long, b long")


def _groups(points: DataFrame, least: float) -> DataFrame:
    """Groups (``node``, ``component``) that no link leaves, by search and audit."""
    points = points.select("vec_id", "area", "code")
    groups = points.sparkSession.createDataFrame([], "node long, component long")
    searched = families = points.withColumn("family", F.col("vec_id"))

    def joined(links: DataFrame) -> tuple[DataFrame, DataFrame]:
        merged = stage(components(groups.union(links).toDF("a", "b")), "groups")
        family = merged.select(F.col("node").alias("vec_id"), F.col("component").alias("family"))
        return merged, points.join(family, "vec_id", "left").withColumn("family", F.coalesce("family", "vec_id"))

    seed = 0
    while True:
        seed += 1
        lists = _descend(searched, seed)
        found = lists.select("vec_id", F.explode("near").alias("n")).where(F.col("n.score") >= least).select("vec_id", "n.other")
        if not found.isEmpty():
            groups, families = joined(found)
        saturated = lists.where((F.size("near") == NEIGHBOURS) & (F.element_at("near", -1)["score"] >= least))
        if not saturated.isEmpty():
            searched = families.join(saturated, "vec_id", "left_semi")
            continue
        missed = stage(_missed(families, least, seed), "missed")
        if missed.isEmpty():
            return groups
        groups, families = joined(missed)
        searched = families


def _counted(least: float):
    """For each vector of a cell the number of vectors linked with it, copies
    included, and the least one connected with it there."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell", 1 << 21):
            cell = table.column("cell").to_numpy()
            bounds = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1], [True])))
            for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
                rows = table.slice(begin, end - begin).combine_chunks()
                ids, block, copies = (rows.column(c).to_numpy() for c in ("vec_id", "block", "copies"))
                unit = _unit(np.array(rows.column("embedding").to_pylist(), dtype=np.float64))
                within = rows.column("within")[0].as_py()
                label, n = np.arange(len(ids)), np.zeros(len(ids), dtype=np.int64)
                for k in range(0, len(ids), SLICE):
                    linked = unit[k : k + SLICE] @ unit.T >= least
                    if within:
                        linked[np.arange(len(linked)), np.arange(k, k + len(linked))] = False
                    else:
                        linked &= block[k : k + SLICE, None] != block
                    n[k : k + SLICE] = linked @ copies
                    row, column = np.nonzero(linked)
                    label = join_labels(len(ids), np.concatenate((np.arange(len(ids)), row + k)), np.concatenate((label, column)))
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[label]), pa.array(n)], ["a", "b", "n"])

    return run


def _links(points: DataFrame, groups: DataFrame, least: float) -> DataFrame:
    """Compares the vectors of each group, a pair of blocks at a time."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = groups.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    cells = dealt.select(
        F.col("node").alias("vec_id"), "component", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("facing")
    ).select(
        "vec_id",
        "block",
        (F.col("block") == F.col("facing")).alias("within"),
        F.xxhash64("component", F.least("block", "facing"), F.greatest("block", "facing")).alias("cell"),
    )
    rows = cells.join(points.select("vec_id", "copies", "embedding"), "vec_id")
    rows = rows.repartition(shuffle_partitions(points.sparkSession), "cell").sortWithinPartitions("cell")
    return stage(rows.mapInArrow(_counted(least), "a long, b long, n long"), "vector-links")


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors with a cosine of ``least`` or more),
    ``component_id`` (the least ``vec_id`` reachable by links) and ``kept`` (whether
    that is the vector itself) for each vector of ``vectors`` (vec_id, embedding,
    label)."""
    sound = F.col("label").isNotNull() & F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0),
        F.lit(False),
    )
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", F.xxhash64("label", F.size("embedding")).alias("area"), sound.alias("sound"))
    same = F.struct("sound", "area", F.xxhash64("embedding").alias("x"), F.xxhash64(F.lit(1), "embedding").alias("y"))
    one = rows.where("vec_id is not null").groupBy("vec_id").agg(F.max(same).alias("s"))
    heads = one.where("s.sound").groupBy("s").agg(F.min("vec_id").alias("head"), F.count("*").alias("copies"))
    classes = stage(one.join(heads, "s", "left").select("vec_id", "s", F.coalesce("head", "vec_id").alias("head"), F.coalesce("copies", F.lit(1)).alias("copies")), "classes")
    chosen = classes.where("s.sound and vec_id = head").select("vec_id", "s", "copies")
    first = rows.withColumn("s", same).join(chosen, ["vec_id", "s"]).select("vec_id", rows["area"], "copies", "embedding").dropDuplicates(["vec_id"])
    kind = vectors.schema["embedding"].dataType.simpleString()
    points = stage(first.mapInArrow(_codes, f"vec_id long, area long, copies long, code binary, embedding {kind}"), "points")

    links = _links(points, _groups(points, least - SLACK), least)
    counts = links.groupBy(F.col("a").alias("head")).agg(F.sum("n").alias("n"))
    found = components(links.select("a", "b")).select(F.col("node").alias("head"), "component")
    out = classes.join(counts, "head", "left").join(found, "head", "left")
    component = F.coalesce("component", "head")
    unnamed = rows.where("vec_id is null").select("vec_id", F.lit(0).cast("long"), F.lit(None).cast("long"), F.lit(True))
    return out.select(
        "vec_id",
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    ).union(unnamed)


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of the table ``embeddings``."""
    return near_duplicate_vectors(read(spark, base, "embeddings"))
