"""Byte-level BPE over a shuffle of distinct words.

Splitting a text gives far more words than there are distinct ones, so each
word is encoded once for the whole corpus:

1. A task splits its documents into words and keeps, for each batch, the
   distinct words and the position of every occurrence.
2. Distinct words go to a task by their hash. It encodes those it has not
   seen yet and returns the ids of each batch's words.
3. Words and positions of a batch meet again, and its documents are put
   together.

Decoding looks ids up in the table of token bytes. Null texts count as empty.
Rows are handled one by one, whatever their ids.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from sellwise.llm.common import read, shuffle_partitions, whole_groups
from sellwise.llm.tokens import tokenizer_file

RANKS = "byte_bpe_multi_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BATCH_CHARS = 12_000_000
_SCHEMA = "batch long, shard int, doc_ids array<long>, sizes binary, data binary"
_FIELDS = pa.schema([("batch", pa.int64()), ("shard", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.binary()), ("data", pa.binary())])


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file."""
    lines = tokenizer_file(path, RANKS).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}


def _planes(numbers: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then the next ones, and so on: the upper
    bytes of small numbers are mostly equal and pack well side by side."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _row(batch: int, shard: int, doc_ids: list | None, sizes: np.ndarray, data: bytes) -> pa.RecordBatch:
    pack = zstandard.ZstdCompressor(level=3).compress
    return pa.RecordBatch.from_pylist(
        [{"batch": batch, "shard": shard, "doc_ids": doc_ids, "sizes": pack(_planes(sizes)), "data": pack(data)}], schema=_FIELDS
    )


def _numbers(packed: pa.Scalar) -> np.ndarray:
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed.as_py()), dtype=np.uint8)
    return np.ascontiguousarray(raw.reshape(4, -1).T).view("<u4").ravel()


def _split(shards: int):
    """Rows of shard -1 hold the positions of a batch and the shard of each of its
    words, others the words. Positions name words by how common they are."""

    def emit(batch: int, doc_ids: list, texts: list[str]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        split, sizes, at = regex.compile(PATTERN).findall, [], []
        for text in texts:
            found = split(text)
            sizes.append(len(found))
            at.append(np.fromiter((known.setdefault(w, len(known)) for w in found), dtype=np.int64, count=len(found)))
        places = np.concatenate(at)
        common = np.argsort(-np.bincount(places, minlength=len(known)), kind="stable")
        rank = np.empty(len(known), dtype=np.int64)
        rank[common] = np.arange(len(known))
        listed = list(known)
        words = [listed[k].encode() for k in common]
        target = np.array([_shard(w, shards) for w in words], dtype=np.int64)
        order = np.argsort(target, kind="stable")
        yield _row(batch, -1, doc_ids, np.array(sizes), _planes(np.concatenate((rank[places], target))))
        bounds = np.searchsorted(target[order], np.arange(shards + 1))
        for shard in np.flatnonzero(np.diff(bounds)):
            own = [words[k] for k in order[bounds[shard] : bounds[shard + 1]]]
            yield _row(batch, int(shard), None, np.array([len(w) for w in own]), b"".join(own))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, doc_ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                doc_ids.append(doc_id)
                texts.append(text or "")
                size += len(texts[-1])
                if size >= _BATCH_CHARS:
                    yield from emit(number, doc_ids, texts)
                    number, doc_ids, texts, size = number + 1, [], [], 0
        if texts:
            yield from emit(number, doc_ids, texts)

    return run


def _shard(word: bytes, shards: int) -> int:
    return zlib.crc32(word) % shards


def _encode(ranks: dict[bytes, int]):
    """Replace the words of a row by their ids; rows of positions pass."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        # Words come split, so the pattern takes each as a whole.
        encode = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        known: dict[bytes, np.ndarray] = {}
        for batch in batches:
            for k in range(batch.num_rows):
                if batch.column("shard")[k].as_py() < 0:
                    yield batch.slice(k, 1)
                    continue
                sizes = _numbers(batch.column("sizes")[k])
                data = zstandard.ZstdDecompressor().decompress(batch.column("data")[k].as_py())
                ends = np.cumsum(sizes).tolist()
                words = [data[a:b] for a, b in zip([0, *ends], ends, strict=False)]
                for word in words:
                    if word not in known:
                        known[word] = np.array(encode(word.decode()), dtype="<u4")
                ids = [known[word] for word in words]
                yield _row(batch.column("batch")[k].as_py(), batch.column("shard")[k].as_py(), None, np.array([len(x) for x in ids]), _planes(np.concatenate(ids)))

    return run


def _assemble(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "batch", 1):
        batch = table.column("batch").to_numpy()
        bounds = np.flatnonzero(np.concatenate(([True], batch[1:] != batch[:-1], [True])))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            rows = table.slice(a, b - a)
            sizes, data = ([_numbers(x) for x in rows.column(c)] for c in ("sizes", "data"))
            lengths = np.concatenate([np.empty(0, dtype=np.int64), *sizes[1:]]).astype(np.int64)
            ids = np.concatenate([np.empty(0, dtype="<u4"), *data[1:]])
            starts = np.cumsum(lengths) - lengths
            doc_ids, ends = rows.column("doc_ids")[0].as_py(), np.cumsum(sizes[0], dtype=np.int64).tolist()
            # Words came back by shard; bring them in the order that positions name.
            by_shard = np.argsort(data[0][ends[-1] :], kind="stable")
            for values in (lengths, starts):
                values[by_shard] = values.copy()
            for k in range(0, len(doc_ids), 200):
                some = ends[k : k + 200]
                first = ends[k - 1] if k else 0
                places = data[0][first : some[-1]]
                size = lengths[places]
                after = np.cumsum(size)
                whole = ids[np.repeat(starts[places] - after + size, size) + np.arange(int(after[-1]) if len(after) else 0)]
                offsets = np.concatenate(([0], after))[np.array([0, *(e - first for e in some)])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids[k : k + 200], pa.int64()), pa.ListArray.from_arrays(offsets.astype(np.int32), whole.astype(np.int32))], ["doc_id", "ids"]
                )


def encode_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id`` and token ``ids`` of each row of ``docs``. ``ranks`` is as large
    as the vocabulary, whatever the corpus."""
    n = shuffle_partitions(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_split(n), _SCHEMA)
    own = F.when(F.col("shard") < 0, F.xxhash64("batch")).otherwise(F.col("shard").cast("long"))
    encoded = rows.repartition(n, own).mapInArrow(_encode(ranks), _SCHEMA)
    return encoded.repartition(n, "batch").sortWithinPartitions("batch", "shard").mapInArrow(_assemble, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ``ids`` stand for."""
    table = {rank: token for token, rank in ranks.items()}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [b"".join(map(table.__getitem__, ids.as_py() or ())) for ids in batch.column("ids")]
            yield batch.append_column("decoded", pa.array(texts, pa.binary()))

    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField("decoded", BinaryType())]))


def byte_token_report(spark: SparkSession, base: str) -> DataFrame:
    """Encode ``documents``, decode the ids, and give digests of both."""
    ranks = read_ranks()
    decoded = decode_ids(encode_texts(read(spark, base, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
