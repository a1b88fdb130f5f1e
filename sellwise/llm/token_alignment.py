"""Which tokens of two tokenizers stand for the same stretch of text.

The tokens of either tokenizer cut a text into byte ranges. Where both end at one
byte the text falls into groups: within a group ranges overlap, across groups
none do. ``align_tokens`` gives the groups of each text and how its overlapping
pairs of tokens (links) compare with those of the whole corpus.

1. Neither tokenizer joins across a space that follows a word, so a task cuts its
   texts there and aligns each distinct part once for a block of texts.
2. Every token points to the token of the other side that overlaps it and reaches
   farthest right. Following two pointers at once doubles the distance, so all
   tokens soon point to the last one of their group, which labels it.
3. Links are counted by pair of ids over all blocks, one row for each pair in a
   block, and the counts return to the blocks, which sum them up for each text.

The byte-level tokenizer (side A) reads a space and the text; the piece tokenizer
(side B) adds that space itself. A text that is null, empty or not given back byte
for byte by both has no tokens: zeros and an empty ``groups``. Rows are handled one
by one, so repeated ones give repeated results and count as often; columns other
than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellwise.llm.common import read, stage
from sellwise.llm.tokens import tokenizer_file
from sellwise.llm.word_merges import byte_characters, gather

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
_BLOCK_CHARS = 2_500_000
_AT_ONCE = 5_000
_ROWS_OUT = 500
_CUT = re.compile(r"(?<=\S)(?= )")
_SHIFT = 20  # ids of side B take fewer bits
_BLOCK = pa.schema(
    [("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("pairs", pa.list_(pa.struct([("pair", pa.int64()), ("n", pa.int64())])))]
    + [(name, pa.binary()) for name in ("sizes", "parts", "shapes", "links", "groups")]
)
_BLOCK_TYPE = "block long, doc_ids array<long>, pairs array<struct<pair: long, n: long>>, sizes binary, parts binary, shapes binary, links binary, groups binary"


def last_of_group(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For tokens that end at these bytes, on two sides of one text, the number of
    the last token of side B in the group of each."""
    n = len(ends_a)
    over_a, over_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    target = np.concatenate((over_a + n, np.where(ends_a[over_b] > ends_b, over_b, np.arange(n, n + len(ends_b)))))
    while True:
        farther = target[target]
        if np.array_equal(farther, target):
            return target[:n] - n, target[n:] - n
        target = farther


class _Side:
    """Ids of texts, and the bytes and names of ids."""

    def __init__(self, tokens: list[bytes], encode) -> None:
        self.encode, self._tokens = encode, pa.array(tokens, pa.binary())
        self.lengths = np.array([len(t) for t in tokens])

    def flat(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        counts, flat = np.empty(len(parts), dtype=np.int64), [np.empty(0, dtype=np.int64)]
        for k in range(0, len(parts), _AT_ONCE):
            ids = self.encode(parts[k : k + _AT_ONCE])
            counts[k : k + _AT_ONCE] = [len(some) for some in ids]
            flat.append(np.fromiter(chain.from_iterable(ids), dtype=np.int64))
        return np.concatenate(flat), counts

    def spelled(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The bytes that the ids of each part stand for."""
        lists = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(counts))).astype(np.int32), self._tokens.take(pa.array(ids)))
        return pc.binary_join(lists, b"")


def _byte_side(definition: str) -> _Side:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
    of = {character: b for b, character in enumerate(byte_characters())}
    tokens = [b""] * tokenizer.get_vocab_size()
    for token, i in json.loads(definition)["model"]["vocab"].items():
        tokens[i] = bytes(map(of.__getitem__, token))
    return _Side(tokens, lambda parts: [e.ids for e in tokenizer.encode_batch_fast(parts, add_special_tokens=False)])


def _piece_side(model: bytes) -> _Side:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    if any(" " in piece.replace("▁", " ").lstrip(" ") for piece in pieces):
        raise ValueError("a piece of this tokenizer goes on after a word ends")
    tokens = [bytes([int(p[3:5], 16)]) if processor.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def encode(parts: list[str]) -> list[list[int]]:
        # The processor adds the first space itself, but to no empty text.
        ids = processor.encode([part[1:] for part in parts], num_threads=1)
        return [some or processor.encode("a ")[1:] for some in ids]

    return _Side(tokens, encode)


def _pack(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values).tobytes())


def _unpack(packed: bytes, kind: type = np.int32) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), dtype=kind)


class _Aligner:
    def __init__(self, definition: str, model: bytes) -> None:
        self._a, self._b = _byte_side(definition), _piece_side(model)
        self._size = max(len(self._a.lengths), len(self._b.lengths))
        self._names = pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(self._size)])

    def block(self, number: int, doc_ids: list, texts: list[np.ndarray], parts: list[str]) -> pa.RecordBatch:
        """A row with the alignment of ``parts`` and the parts of each text."""
        (a, in_a), (b, in_b) = self._a.flat(parts), self._b.flat(parts)
        told = pa.array([part.encode() for part in parts], pa.binary())
        good = pc.and_(pc.equal(self._a.spelled(a, in_a), told), pc.equal(self._b.spelled(b, in_b), told)).to_numpy(zero_copy_only=False)
        texts = [text if good[text].all() else text[:0] for text in texts]
        a, b = a[np.repeat(good, in_a)], b[np.repeat(good, in_b)]
        in_a, in_b = np.where(good, in_a, 0), np.where(good, in_b, 0)
        ends_a, ends_b = np.cumsum(self._a.lengths[a]), np.cumsum(self._b.lengths[b])
        last_a, last_b = last_of_group(ends_a, ends_b)
        # Every byte range between two ends belongs to one link.
        ranges = np.union1d(ends_a, ends_b)
        links = a[np.searchsorted(ends_a, ranges)] << _SHIFT | b[np.searchsorted(ends_b, ranges)]
        part_ends = np.concatenate(([0], ends_b))[np.cumsum(in_b)]
        in_links = np.diff(np.searchsorted(ranges, part_ends, "right"), prepend=0)
        in_groups = np.diff(np.searchsorted(np.flatnonzero(last_b == np.arange(len(b))), np.cumsum(in_b)), prepend=0)
        times = np.bincount(np.concatenate([np.empty(0, dtype=np.int32), *texts]), minlength=len(parts))
        pairs, which = np.unique(links, return_inverse=True)
        counts = np.bincount(which, np.repeat(times, in_links), len(pairs)).astype(np.int64)
        names = self._group_names(a, b, last_a, last_b, in_a, in_b)
        return pa.RecordBatch.from_pylist(
            [
                {
                    "block": number,
                    "doc_ids": doc_ids,
                    "pairs": [{"pair": p, "n": n} for p, n in zip(pairs.tolist(), counts.tolist(), strict=True)],
                    "sizes": _pack(np.array([len(t) for t in texts], dtype=np.int32)),
                    "parts": _pack(np.concatenate([np.empty(0, dtype=np.int32), *texts])),
                    "shapes": _pack(np.stack((in_a, in_b, in_groups, in_links)).astype(np.int32)),
                    "links": _pack(which.astype(np.int32)),
                    "groups": zstandard.ZstdCompressor(level=1).compress("\n".join(names.to_pylist()).encode()),
                }
            ],
            schema=_BLOCK,
        )

    def _group_names(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray) -> pa.Array:
        """For each part ``a1,a2|b1;a3|b2,b3``: ids of both sides by group."""
        owner = np.concatenate((last_a * 2, last_b * 2 + 1))
        order = np.argsort(owner, kind="stable")
        closes = np.diff(owner[order], append=-1) != 0
        mark = np.where(closes, 1 + owner[order] % 2, 0)
        part_ends = np.cumsum(in_a + in_b)
        mark[part_ends[in_a > 0] - 1] = 3
        text = self._names.take(pa.array(np.concatenate((a, b))[order] + mark * self._size))
        lists = pa.ListArray.from_arrays(np.concatenate(([0], part_ends)).astype(np.int32), text)
        return pc.binary_join(lists, "")


def _align(definition: str, model: bytes):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = _Aligner(definition, model), TaskContext.get().partitionId() << 32
        known: defaultdict[str, int] = defaultdict()
        known.default_factory = known.__len__
        doc_ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, scalar in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                text = scalar.as_py()
                parts = _CUT.split(f" {text}") if text else []
                doc_ids.append(doc_id)
                texts.append(np.fromiter(map(known.__getitem__, parts), dtype=np.int32, count=len(parts)))
                size += len(text or "")
                if size >= _BLOCK_CHARS:
                    yield aligner.block(number, doc_ids, texts, list(known))
                    known.clear()
                    number, doc_ids, texts, size = number + 1, [], [], 0
        if texts:
            yield aligner.block(number, doc_ids, texts, list(known))

    return run


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over stretches of these lengths."""
    return np.diff(np.concatenate(([0], np.cumsum(values)))[np.concatenate(([0], np.cumsum(counts)))])


def _report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            block = {name: batch.column(name)[row] for name in batch.schema.names}
            sizes, parts, links = (_unpack(block[name].as_py()) for name in ("sizes", "parts", "links"))
            shapes = _unpack(block["shapes"].as_py()).reshape(4, -1).astype(np.int64)
            groups = pa.array(zstandard.ZstdDecompressor().decompress(block["groups"].as_py()).decode().split("\n"))
            scores = block["scores"].values
            total, best = (scores.field(k).to_numpy() if scores is not None else np.empty(0, dtype=np.int64) for k in (1, 2))
            table = [*shapes, _sums(best[links], shapes[3]), _sums(total[links], shapes[3])]
            columns = [pa.array(_sums(values[parts], sizes)) for values in table]
            ends, doc_ids = np.concatenate(([0], np.cumsum(sizes))), block["doc_ids"].values
            for k in range(0, len(sizes), _ROWS_OUT):
                rows = ends[k : k + _ROWS_OUT + 1]
                lists = pa.ListArray.from_arrays((rows - rows[0]).astype(np.int32), groups.take(pa.array(parts[rows[0] : rows[-1]])))
                some = [doc_ids.slice(k, _ROWS_OUT), *(c.slice(k, _ROWS_OUT) for c in columns), pc.binary_join(lists, ";")]
                yield pa.RecordBatch.from_arrays(some, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])


def align_tokens(docs: DataFrame, byte_tokenizer: str | None = None, piece_tokenizer: str | None = None) -> DataFrame:
    """For each row of ``docs``: ``doc_id``; the tokens of either side ``n_a`` and
    ``n_b``; ``n_groups`` and ``n_links``; ``n_best``, the links whose pair of ids is
    linked as often in the corpus as any with the same id on side B; ``count_sum``,
    the corpus-wide links of each link's pair, summed up; and ``groups``, the ids as
    ``a1,a2|b1;a3|b2,b3``. The two tokenizer files take about 2 MB."""
    definition = tokenizer_file(byte_tokenizer, BYTE_TOKENIZER).read_text()
    model = tokenizer_file(piece_tokenizer, PIECE_TOKENIZER).read_bytes()
    blocks = stage(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_align(definition, model), _BLOCK_TYPE), "alignment")
    pairs = blocks.select("block", F.explode("pairs").alias("link")).select("block", "link.pair", "link.n")
    counts = pairs.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("b", F.col("pair").bitwiseAND((1 << _SHIFT) - 1))
    highest = counts.groupBy("b").agg(F.max("total").alias("highest"))
    rated = counts.join(highest, "b").select("pair", "total", (F.col("total") == F.col("highest")).cast("long").alias("best"))
    # As many rows for a block as it has pairs, sorted as its links number them.
    scores = pairs.join(rated, "pair").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("pair", "total", "best"))).alias("scores"))
    joined = blocks.drop("pairs").join(scores, "block", "left")
    columns = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long"
    return joined.mapInArrow(_report, f"doc_id long, {columns}, groups string")


def alignment_report(spark: SparkSession, base: str) -> DataFrame:
    """Align the tokens of ``documents``, with a digest in place of the groups."""
    aligned = align_tokens(read(spark, base, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")
