"""Pack tokenized documents into sequences of a fixed capacity, best fit first.

Only the number of pieces of each length matters for where pieces go, and
there are no more lengths than the capacity. So the plan is made once, from
those counts: lengths in decreasing order, each into the tightest open
sequence that holds it, found in a segment tree over remaining capacities.
Equal pieces and equal sequences are placed together, as runs; the plan's size
depends on the capacity, not on the corpus. Spark numbers the pieces of each
length and looks up their runs.

A null text counts as empty and still has its end id. Rows that repeat a
``doc_id`` are packed one by one. Other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellwise.llm.common import read, shuffle_partitions, stage
from sellwise.llm.word_merges import encode_texts

CAPACITY = 2048
END_ID = 0


class _Capacities:
    """Segment tree over remaining capacities: which have open sequences."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._open = [0] * (2 * self._leaves)

    def change(self, capacity: int, by: int) -> None:
        at = capacity + self._leaves
        while at:
            self._open[at] += by
            at //= 2

    def tightest(self, size: int) -> int | None:
        """The least open capacity of at least ``size``."""
        at = size + self._leaves
        while not self._open[at]:
            while at & 1:  # a right child: what follows is further up
                at //= 2
            if not at:
                return None
            at += 1
        while at < self._leaves:
            at = 2 * at if self._open[2 * at] else 2 * at + 1
        return at - self._leaves


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Runs of a best-fit-decreasing packing of ``counts[length]`` pieces:
    length, first piece, pieces, pieces for each sequence, first sequence, and
    offset in it. Runs of a length follow one another."""
    tree, free, runs, used = _Capacities(capacity), {}, [], 0
    for length in sorted(counts, reverse=True):
        done = 0
        while done < counts[length]:
            left = counts[length] - done
            room = tree.tightest(length)
            if room is None:
                room, first, many = capacity, used, -(-left // (capacity // length))
                used += many
            else:
                first, many = free[room].pop()
                tree.change(room, -1)
            each = room // length
            placed = min(left, each * many)
            runs.append((length, done, placed, each, first, capacity - room))
            done += placed
            full, rest = divmod(placed, each)
            for begin, n, taken in ((first, full, each), (first + full, min(rest, 1), rest), (first + full + (rest > 0), many - full - (rest > 0), 0)):
                if n and room > taken * length:
                    free.setdefault(room - taken * length, []).append((begin, n))
                    tree.change(room - taken * length, 1)
    return runs


def _pieces(capacity: int, with_ids: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.uint32(END_ID).astype("<u4").tobytes()
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                rows: list[tuple] = []
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                    ids += end
                    for k in range(0, len(ids) // 4, capacity):
                        piece = ids[4 * k : 4 * (k + capacity)]
                        rows.append((doc_id, k // capacity, k, len(piece) // 4, zlib.crc32(piece), piece))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _TYPES, strict=True)]
                yield pa.RecordBatch.from_arrays(columns if with_ids else columns[:-1], _NAMES if with_ids else _NAMES[:-1])

    return run


_NAMES = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]


def token_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """The token ids of each document and an end id, cut into pieces of at most
    ``capacity``. ``ids`` holds little-endian unsigned 32-bit numbers."""
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return encode_texts(docs, tokenizer, special=False).mapInArrow(_pieces(capacity, with_ids), schema)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (read twice, so best a stored table) with ``sequence_id`` and
    ``offset``. Pieces of a sequence fill it from 0 on without gaps."""
    spark = pieces.sparkSession
    # A length may hold a third of all pieces: number them in many parts.
    parted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shuffle_partitions(spark))))
    counted = parted.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    begins = counted.select("length", "part", before.alias("before"))
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = spark.createDataFrame(
        [(r[0], r[1], r[1] + r[2], *r[3:]) for r in best_fit(counts, capacity)],
        "length long, first long, last long, each long, sequence long, filled long",
    )
    number = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece"))
    ranked = parted.withColumn("number", number).join(begins, ["length", "part"]).withColumn("rank", F.col("before") + F.col("number") - 1)
    placed = ranked.alias("p").join(
        F.broadcast(runs.alias("r")),
        (F.col("p.length") == F.col("r.length")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last")),
    )
    nth = F.col("rank") - F.col("first")
    return placed.select(
        *[f"p.{c}" for c in pieces.columns],
        (F.col("sequence") + F.floor(nth / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("filled") + nth % F.col("each") * F.col("p.length")).cast("long").alias("offset"),
    )


def sequences(packed: DataFrame) -> DataFrame:
    """One row for each sequence: its ``ids``, and the documents in it."""
    inside = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "piece", "ids")))
    return packed.groupBy("sequence_id").agg(inside.alias("inside")).select(
        "sequence_id",
        F.col("inside.doc_id").alias("doc_ids"),
        F.aggregate("inside", F.lit(b""), lambda ids, x: F.concat(ids, x["ids"])).alias("ids"),
    )


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of ``documents`` goes in sequences of 2,048 tokens."""
    return pack(stage(token_pieces(read(spark, base, "documents"), with_ids=False), "pieces"))
