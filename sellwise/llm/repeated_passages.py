"""Cut passages that occur earlier in the corpus, found with suffix arrays.

A byte goes if it is covered by a string of ``length`` bytes that also starts
earlier: in a document with a smaller ``doc_id``, or further up in the same
one. Overlapping occurrences count, and all strings are judged on the input.

1. Every window of ``length`` bytes has a key: the least hash of the short
   strings in it. Equal windows have equal keys, wherever they are, and
   neighbouring windows mostly share one, so a document is a few stretches
   for each hundred bytes. Only keys found twice or more can hold repeats.
2. The bytes of those stretches go to shards by key, so all occurrences of a
   window meet. Copies of a stretch that a task has already seen stay behind;
   that bounds what a very common passage sends to one shard.
3. Each shard sorts its suffixes by induced sorting and compares neighbours
   (``suffix_array``). Windows that are equal stand side by side; all but the
   earliest are repeats.
4. The repeats of a document are cut from its text.

Texts travel once, compressed, and serve both steps 2 and 4.

Null texts count as empty. Rows without a ``doc_id`` stay whole and are no
one's earlier occurrence. Rows with the same ``doc_id`` and text are the same
place, so neither repeats the other. Other columns are ignored or kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellwise.llm.common import read, shuffle_partitions, whole_groups
from sellwise.llm.shingles import mix
from sellwise.llm.suffix_array import join_strings, repeats_previous, suffix_array

LENGTH = 100
_GRAM = 16
_SHARD_BYTES = 1 << 20
_BLOCK = 1 << 18


def _window_keys(raw: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Key of the window at each position of ``raw``, and whether the window
    starts with the short string that gives its key."""
    grams = mix(raw.astype(np.uint64))
    span = 1
    while span < _GRAM:
        grams = grams[:-span] * np.uint64(0xBF58476D1CE4E5B9 + 2 * span) + grams[span:]
        grams ^= grams >> np.uint64(31)
        span *= 2
    own, wide, span = grams, length - _GRAM + 1, 1
    while 2 * span <= wide:
        grams = np.minimum(grams[:-span], grams[span:])
        span *= 2
    rest = wide - span
    keys = np.minimum(grams[: len(grams) - rest], grams[rest:]) if rest else grams
    return keys, own[: len(keys)] == keys


def _stretches(length: int):
    """Runs of windows with one key: ``key``, ``doc_id``, ``start``, ``windows``."""

    def of_block(ids: list[int], texts: list[bytes]) -> pa.RecordBatch:
        begins = np.cumsum([0, *map(len, texts)])
        keys, leads = _window_keys(np.frombuffer(b"".join(texts), dtype=np.uint8), length)
        inside = np.zeros(len(keys) + 1, dtype=np.int8)
        np.add.at(inside, begins[:-1], 1)
        np.add.at(inside, np.minimum(begins[1:] - length + 1, len(keys)), -1)
        cut = np.concatenate(([True], keys[1:] != keys[:-1]))
        cut[begins[:-1][begins[:-1] < len(keys)]] = True
        cut[(begins[1:] - length + 1)[:-1]] = True
        start = np.flatnonzero(cut)
        size = np.diff(start, append=len(keys))
        # A key that outlasts its first string recurs in the stretch, which may
        # then repeat itself: an extra row without windows makes it count twice.
        again = np.flatnonzero(leads[:-1] & ~cut[1:])
        again = np.unique(np.searchsorted(start, again, side="right") - 1)
        start, size = np.concatenate((start, start[again])), np.concatenate((size, np.zeros(len(again), dtype=np.int64)))
        valid = np.cumsum(inside[:-1])[start] > 0
        start, size = start[valid], size[valid]
        doc = np.searchsorted(begins, start, side="right") - 1
        return pa.RecordBatch.from_arrays(
            [
                pa.array(keys[start].view(np.int64)),
                pa.array(np.array(ids, dtype=np.int64)[doc]),
                pa.array((start - begins[doc]).astype(np.int32)),
                pa.array(size.astype(np.int32)),
            ],
            ["key", "doc_id", "start", "windows"],
        )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        texts: list[bytes] = []
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                text = text.as_py()
                if len(text) < length:
                    continue
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
                if size >= _BLOCK:
                    yield of_block(ids, texts)
                    ids, texts, size = [], [], 0
        if texts:
            yield of_block(ids, texts)

    return run


def _cut_out(length: int):
    """The bytes of each stretch, for its shard. A stretch that repeats one of
    an earlier document of this task needs no shard: all of it is a repeat."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        seen: dict[bytes, tuple[int, int]] = {}
        for batch in batches:
            columns = batch.column("parts").values
            bounds = batch.column("parts").offsets.to_numpy()
            key, start, windows = (columns.field(k).to_numpy() for k in range(3))
            out: list[tuple] = []
            size = 0
            for row, (doc_id, text) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("packed"), strict=True)):
                if bounds[row] == bounds[row + 1]:
                    continue
                text = unpack(text.as_py())
                version = xxhash.xxh32_intdigest(text)
                own = np.arange(bounds[row], bounds[row + 1])
                for k in own[np.argsort(start[own])].tolist():
                    at, n = int(start[k]), int(windows[k])
                    part = text[at : at + n + length - 1]
                    if len(part) < length:
                        continue
                    first = seen.setdefault(xxhash.xxh3_128_digest(part), (doc_id, at))
                    known = first < (doc_id, at)
                    out.append((doc_id if known else int(key[k]), doc_id, version, at, len(part), None if known else part))
                    size += len(part)
                    if size > 1 << 22:
                        yield _rows(out)
                        out, size = [], 0
            if out:
                yield _rows(out)

    return run


_PARTS = pa.schema(
    [("key", pa.int64()), ("doc_id", pa.int64()), ("version", pa.int64()), ("start", pa.int32()), ("size", pa.int32()), ("part", pa.binary())]
)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), _PARTS, strict=True)], schema=_PARTS
    )


def _repeats(length: int):
    """Per stretch, the byte runs [``start``, ``stop``) that repeat an earlier one."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key", _SHARD_BYTES):
            doc_id, version, start, size = (table.column(c).to_numpy() for c in ("doc_id", "version", "start", "size"))
            parts = table.column("part").to_pylist()
            first: dict[bytes, int] = {}
            for k, part in enumerate(parts):
                if part is not None:
                    f = first.setdefault(part, k)
                    if (doc_id[k], start[k]) < (doc_id[f], start[f]):
                        first[part] = k
            repeated = np.array(
                [p is None or (doc_id[k], start[k]) != (doc_id[first[p]], start[first[p]]) for k, p in enumerate(parts)]
            )
            row, begin, end = np.flatnonzero(repeated), start[repeated], (start + size)[repeated]
            if first:
                owner = np.fromiter(first.values(), dtype=np.int64, count=len(first))
                at, a, b = _repeats_within(list(first), doc_id[owner], start[owner], length)
                row, begin, end = (np.concatenate(x) for x in ((row, owner[at]), (begin, a), (end, b)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_id[row]), pa.array(version[row]), pa.array(begin.astype(np.int32)), pa.array(end.astype(np.int32))],
                ["doc_id", "version", "start", "stop"],
            )

    return run


def _repeats_within(parts: list[bytes], doc_id: np.ndarray, start: np.ndarray, length: int):
    """Index into ``parts``, start and stop (in its document) of each run of
    bytes covered by windows that also occur earlier."""
    text, begins = join_strings(parts)
    sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
    step = np.zeros(len(text) + 1, dtype=np.int8)
    step[begins] = 1
    step[begins + sizes - length + 1] = -1
    whole = np.cumsum(step[:-1], dtype=np.int8) > 0
    order = suffix_array(text, length)
    order = order[whole[order]]
    equal = repeats_previous(text, order, length)[order]
    part = np.repeat(np.arange(len(parts)), sizes + 1)[order]
    group = np.cumsum(~equal) - 1
    several = np.bincount(group)[group] > 1
    order, part, group = order[several], part[several], group[several]
    place = start[part] + order - begins[part]
    ranked = np.lexsort((place, doc_id[part], group))
    new = np.diff(group[ranked], prepend=-1) != 0
    # Equal places (rows repeated in the input) are one occurrence.
    earliest = ranked[np.maximum.accumulate(np.where(new, np.arange(len(ranked)), 0))]
    later = (doc_id[part[ranked]] != doc_id[part[earliest]]) | (place[ranked] != place[earliest])
    at = np.sort(order[ranked[later]])
    if not len(at):
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    runs = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    head, tail = at[runs], at[np.append(runs[1:], len(at)) - 1]
    of = np.searchsorted(begins, head, side="right") - 1
    return of, start[of] + head - begins[of], start[of] + tail - begins[of] + length


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        texts = [pack(text.as_py() or b"") for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.binary())], ["doc_id", "packed"])


def _spans(texts: DataFrame, packed: DataFrame, length: int) -> DataFrame:
    """``doc_id`` and ``spans`` (version of the text, start, stop) of every
    document with repeats. Spans may overlap."""
    n = shuffle_partitions(texts.sparkSession)
    named = texts.where("doc_id is not null and text is not null")
    found = named.mapInArrow(_stretches(length), "key long, doc_id long, start int, windows int")
    often = found.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    wanted = found.join(often, "key").groupBy("doc_id").agg(F.collect_list(F.struct("key", "start", "windows")).alias("parts"))
    held = packed.join(wanted, "doc_id", "left").sortWithinPartitions("doc_id")
    parts = held.mapInArrow(_cut_out(length), "key long, doc_id long, version long, start int, size int, part binary")
    shards = parts.repartition(n, "key").sortWithinPartitions("key")
    spans = shards.mapInArrow(_repeats(length), "doc_id long, version long, start int, stop int")
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("version", "start", "stop")).alias("spans"))


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        kept, removed, runs = [], [], []
        for text, spans in zip(batch.column("packed"), batch.column("spans"), strict=True):
            text, spans = unpack(text.as_py()), spans.as_py() or []
            version = xxhash.xxh32_intdigest(text) if spans else 0
            end, pieces, n, at = 0, [], 0, -1
            for start, stop in sorted((s["start"], s["stop"]) for s in spans if s["version"] == version):
                if start > at:
                    n += 1
                    pieces.append(text[end:start])
                at = end = max(at, stop)
            kept.append(b"".join(pieces) + text[end:])
            removed.append(len(text) - len(kept[-1]))
            runs.append(n)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
            ["doc_id", "kept", "n_removed", "n_spans"],
        )


def cut_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``kept`` (the bytes that stay), ``n_removed`` and ``n_spans``
    (maximal runs removed) for each row of ``docs``."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    packed = texts.mapInArrow(_packed, "doc_id long, packed binary")
    joined = packed.join(_spans(texts, packed, length), "doc_id", "left")
    return joined.mapInArrow(_cut, "doc_id long, kept binary, n_removed long, n_spans long")


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeats cut from ``text`` and ``n_chars``, if there is such
    a column, set to what is left. A character cut in part goes, and so does a
    document of which nothing is left; texts without repeats stay as they are."""
    cut = cut_repeats(docs, length).where("n_removed > 0").groupBy("doc_id").agg(F.first("kept").alias("__kept"))
    joined = docs.join(cut, "doc_id", "left")
    whole = F.pandas_udf(lambda texts: texts.map(lambda t: None if t is None else bytes(t).decode(errors="ignore")), "string")("__kept")
    text = F.coalesce(whole, "text")
    left = joined.withColumn("text", text).where("__kept is null or trim(text) != ''")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("__kept").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def repeated_passage_report(spark: SparkSession, base: str) -> DataFrame:
    """What cutting repeats of 100 bytes leaves of each of ``documents``."""
    cut = cut_repeats(read(spark, base, "documents"))
    return cut.select(
        "doc_id",
        (F.length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
