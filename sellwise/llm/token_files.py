"""Token ids on disk, in few bytes, and back.

Ids are ranked by how often they occur, so that common ones are small numbers.
A rank takes one to four bytes; two bits of a separate control byte say how
many, so four ids share one. Reading looks each control byte up in a table of
256 rows and gathers the bytes, without a loop over ids.

A folder holds the table ``ranks`` (ids by rank) and the table ``blocks``. A
block has documents in ascending ``doc_id`` order, the number of ids of each,
and two byte strings: ``control`` and ``data``. Blocks are ordered by ``part``
and ``first``, the ids before them in their part.

A null text counts as empty. Rows without a ``doc_id`` come first; rows that
repeat one stand side by side, in the order of their ids as bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellwise.llm.common import read, shuffle_partitions, stage
from sellwise.llm.word_merges import encode_texts, id_bytes
from sellwise.session import fresh_path

END_ID = 2
_BLOCK_IDS = 1 << 19
_SIZES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + np.uint8(1)


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit ``ranks``."""
    size = (1 + (ranks > 0xFF) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)).astype(np.uint8)
    raw = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    data = raw[np.arange(4) < size[:, None]]
    codes = np.zeros(-(-len(size) // 4) * 4, dtype=np.uint8)
    codes[: len(size)] = size - 1
    return (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8).tobytes(), data.tobytes()


def decode_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ranks that ``encode_ranks`` was given."""
    size = _SIZES[np.frombuffer(control, dtype=np.uint8)].ravel()[:n]
    raw = np.zeros((n, 4), dtype=np.uint8)
    raw[np.arange(4) < size[:, None]] = np.frombuffer(data, dtype=np.uint8)
    return raw.view("<u4").ravel()


def _count(width: int):
    """How often each id occurs in a task's texts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                ids = np.frombuffer(b"".join(batch.column("ids").slice(at, 500).to_pylist()), dtype=f"<u{width}")
                seen = np.bincount(ids, minlength=len(total))
                seen[: len(total)] += total
                total = seen
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["id", "n"])

    return run


def _write(by_rank: np.ndarray, width: int):
    rank = np.zeros(int(by_rank.max()) + 1, dtype=np.uint32)
    rank[by_rank] = np.arange(len(by_rank))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        held: list[np.ndarray] = []
        size = 0

        def block() -> pa.RecordBatch:
            control, data = encode_ranks(rank[np.concatenate(held)])
            row = {"part": part, "first": before, "doc_ids": doc_ids, "counts": [len(x) for x in held], "control": control, "data": data}
            return pa.RecordBatch.from_pylist([row], schema=_BLOCK)

        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                some = batch.slice(at, 200)
                for doc_id, ids in zip(some.column("doc_id").to_pylist(), some.column("ids").to_pylist(), strict=True):
                    doc_ids.append(doc_id)
                    held.append(np.append(np.frombuffer(ids, dtype=f"<u{width}"), np.uint32(END_ID)))
                    size += len(held[-1])
                if size >= _BLOCK_IDS:
                    yield block()
                    before += size
                    doc_ids, held, size = [], [], 0
        if held:
            yield block()

    return run


_BLOCK = pa.schema(
    [("part", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())), ("control", pa.binary()), ("data", pa.binary())]
)


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Write the ids of ``docs``, each document with an end id, to ``path``."""
    width = id_bytes(tokenizer)
    encoded = stage(encode_texts(docs, tokenizer, special=False, width=width), "token-ids")
    found = encoded.select("ids").mapInArrow(_count(width), "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    # One row for each id of the vocabulary at most.
    by_rank = [END_ID, *(r.id for r in found.orderBy(F.desc("n"), "id").collect() if r.id != END_ID)]
    docs.sparkSession.createDataFrame([(k, int(i)) for k, i in enumerate(by_rank)], "rank long, id long").coalesce(1).write.parquet(f"{path}/ranks")
    ordered = encoded.repartitionByRange(shuffle_partitions(docs.sparkSession), "doc_id").sortWithinPartitions("doc_id", "ids")
    blocks = ordered.mapInArrow(
        _write(np.array(by_rank), width), "part int, first long, doc_ids array<long>, counts array<long>, control binary, data binary"
    )
    blocks.write.parquet(f"{path}/blocks")


def _read(by_rank: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {c: batch.column(c)[row].as_py() for c in batch.schema.names}
                counts = np.array(block["counts"], dtype=np.int64)
                ends = np.cumsum(counts)
                ids = by_rank[decode_ranks(block["control"], block["data"], int(ends[-1]))]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(block["doc_ids"], pa.int64()),
                        pa.array(ends - counts + block["first"] + block["before"]),
                        pa.array([x.tobytes() for x in np.split(ids, ends[:-1])], pa.binary()),
                    ],
                    ["doc_id", "start", "ids"],
                )

    return run


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids``
    (little-endian unsigned 32-bit numbers) from files at ``path``."""
    blocks = spark.read.parquet(f"{path}/blocks")
    by_rank = np.array([r.id for r in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()], dtype="<u4")
    # One row for each file.
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    begins = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return blocks.join(F.broadcast(begins), "part").mapInArrow(_read(by_rank), "doc_id long, start long, ids binary")


def token_file_report(spark: SparkSession, base: str) -> DataFrame:
    """Write ``documents`` as token files, read them back and describe each
    document from what was read."""
    path = fresh_path(spark, "token-files")
    write_token_files(read(spark, base, "documents"), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
