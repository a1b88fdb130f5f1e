"""Token ids by merging pairs in all words of a task at once, and text from ids.

A byte-pair vocabulary lists the pairs of symbols to merge, in order. Instead
of going through the words one by one, a task keeps an index from each pair to
all places where it stands, over the distinct words of its texts:

1. Texts are cut at spaces and line breaks; each distinct part is split into
   words and the words into bytes, once for a block of texts.
2. Pairs are taken in the order of the vocabulary. All places of a pair merge
   together, and the pairs that this makes join the lists of their places.
3. The ids of each text are gathered from those of its parts.

The work needs no shuffle. A block ends with the rows that fill
``_BLOCK_BYTES``, so the size of a partition does not matter.

A null text counts as empty and has no ids. Rows are handled one by one, so
repeated ones give repeated results; columns other than ``doc_id`` and ``text``
are not read.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sellwise.llm.common import read
from sellwise.llm.tokens import VOCABULARY, tokenizer_file

_BLOCK_BYTES = 8_000_000
_ROWS_OUT = 500
# One word, whose letters each have one lower-case letter.
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_SPECIAL = range(0xF8, 0x100)  # bytes that no UTF-8 text holds stand for special tokens


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary:
    itself where it prints, else the next free one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b if b in shown else 256 + hidden.index(b)) for b in range(256)]


class PairIndexEncoder:
    """Encodes parts of texts by the definition of a byte-level BPE tokenizer
    with word ends. Each token must come from one pair only, and before any pair
    that holds it, as in every vocabulary learned by merging; then the pairs of a
    word never ask for an earlier one. With ``special`` the names of special tokens
    in a text stand for those tokens, otherwise they are ordinary text."""

    def __init__(self, definition: str, special: bool = True) -> None:
        from tokenizers import Tokenizer

        parsed = json.loads(definition)
        model, vocabulary = parsed["model"], parsed["model"]["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self._left, self._right, self._made = (np.array(x, dtype=np.int64) for x in zip(*[(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs], strict=True))
        made_at = np.full(max(vocabulary.values()) + 1, -1)
        made_at[self._made] = np.arange(len(pairs))
        parts_at = np.maximum(made_at[self._left], made_at[self._right])
        if len(np.unique(self._made)) < len(pairs) or (parts_at >= np.arange(len(pairs))).any():
            raise ValueError("a token of this vocabulary has several pairs, or is used before it is made")
        self._size = len(made_at)
        keys = self._left * self._size + self._right
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        characters = byte_characters()
        self._byte = {character: b for b, character in enumerate(characters)}
        self._within = np.array([vocabulary[c] for c in characters])
        self._last = np.array([vocabulary[c + model["end_of_word_suffix"]] for c in characters])
        self.special: dict[str, bytes] = {}
        for b, token in zip(_SPECIAL, parsed["added_tokens"] if special else [], strict=False):
            self.special[token["content"]] = bytes([b])
            self._last[b] = token["id"]
        tokenizer = Tokenizer.from_str(definition)
        self._normalize, self._split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        self._plain = regex.compile(parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall

    def _words(self, part: str) -> list[bytes]:
        if part in self.special:
            return [self.special[part]]
        if part.isprintable() and (part.isascii() or max(part) < "\u0250"):  # Latin letters, none of them combining
            return [word.encode() for word in self._plain(part.lower())]
        return [bytes(map(self._byte.__getitem__, word)) for word, _ in self._split(self._normalize(part))]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair in the order of merges, -1 for none."""
        keys = left.astype(np.int64) * self._size + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where((self._keys[at] == keys) & (left >= 0) & (right >= 0), self._order[at], -1)

    def encode(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``parts``, one after the other, and how many each has."""
        plain = pc.match_substring_regex(parts, _PLAIN_WORD)
        one = plain.to_numpy(zero_copy_only=False)
        split = [self._words(part) for part in parts.filter(pc.invert(plain)).to_pylist()]
        others = pa.array([word for some in split for word in some], pa.binary())
        # Places of each part's words among the words of all parts.
        in_part = np.ones(len(parts), dtype=np.int64)
        in_part[~one] = [len(some) for some in split]
        first = np.cumsum(in_part) - in_part
        where = np.concatenate((first[one], _stretches(first[~one], in_part[~one])))
        numbered = pa.concat_arrays([pc.utf8_lower(parts.filter(plain)).cast(pa.binary()), others]).dictionary_encode()
        words = np.empty(len(where), dtype=np.int64)
        words[where] = numbered.indices.to_numpy()
        ids, counts = self._encode_words(numbered.dictionary)
        ends = np.concatenate(([0], np.cumsum(counts[words])))
        return gather(ids, counts, words), np.diff(ends[np.concatenate(([0], np.cumsum(in_part)))])

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer(b"".join(words.to_pylist()), dtype=np.uint8)
        n = len(codes)
        ends = np.cumsum(pc.binary_length(words).to_numpy(), dtype=np.int64)
        # Place n stands before the first and after the last symbol of each word.
        symbol = np.append(self._within[codes], -1).astype(np.int32)
        symbol[ends - 1] = self._last[codes[ends - 1]]
        after, before = (np.append(np.arange(k, n + k, dtype=np.int32), np.int32(n)) for k in (1, -1))
        after[ends - 1] = n
        before[np.concatenate(([0], ends[:-1]))[: len(ends)]] = n
        self._merge(symbol, after, before)
        left = np.concatenate(([0], np.cumsum(symbol[:-1] >= 0)))[np.concatenate(([0], ends))]
        return symbol[symbol >= 0].astype("<u4"), np.diff(left)

    def _merge(self, symbol: np.ndarray, after: np.ndarray, before: np.ndarray) -> None:
        """Merge pairs in place; symbols that are gone become -1."""
        places: dict[int, list[np.ndarray]] = {}  # by rank, where each pair stands
        waiting: list[int] = []

        def enter(at: np.ndarray) -> None:
            ranks = self._rank(symbol[at], symbol[after[at]])
            order = np.argsort(ranks, kind="stable")
            order = order[np.searchsorted(ranks[order], 0) :]
            ranks, at = ranks[order], at[order]
            cuts = [*np.flatnonzero(np.diff(ranks, prepend=-1)).tolist(), len(at)]
            for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
                rank = int(ranks[begin])
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(waiting, rank)
                places[rank].append(at[begin:end])

        enter(np.arange(len(symbol), dtype=np.int32))
        while waiting:
            rank = heapq.heappop(waiting)
            at = np.concatenate(places.pop(rank))
            left, right = self._left[rank], self._right[rank]
            at = at[(symbol[at] == left) & (symbol[after[at]] == right)]
            if left == right:
                at = _every_other(np.sort(at), after)
            gone = after[at]
            symbol[at], symbol[gone] = self._made[rank], -1
            after[at] = after[gone]
            before[after[gone]] = at
            # Two merged neighbours share the pair between them: enter it once.
            previous = before[at]
            enter(np.concatenate((at, previous[symbol[previous] != self._made[rank]])))


def gather(ids: np.ndarray, counts: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The ids of each ``wanted`` item; item k has ``counts[k]`` of ``ids``, in order."""
    return ids[_stretches((np.cumsum(counts) - counts)[wanted], counts[wanted])]


def _stretches(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[k]`` numbers on from ``starts[k]``, for each k in turn."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


def _every_other(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of places in a row, each of which overlaps the next, every second one."""
    if not len(at):
        return at
    number = np.arange(len(at))
    fresh = np.concatenate(([True], after[at[:-1]] != at[1:]))
    return at[(number - np.maximum.accumulate(np.where(fresh, number, 0))) % 2 == 0]


def id_bytes(tokenizer: str | None = None) -> int:
    """2 if each id of the vocabulary fits into two bytes, else 4."""
    parsed = json.loads(tokenizer_file(tokenizer, VOCABULARY).read_text())
    return 2 if max(*parsed["model"]["vocab"].values(), *(t["id"] for t in parsed["added_tokens"])) < 1 << 16 else 4


def _encode(definition: str, special: bool, width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PairIndexEncoder(definition, special)
        for block in _blocks(batches):
            texts = block.column("text").combine_chunks().fill_null("")
            for name in encoder.special:
                texts = pc.replace_substring(texts, name, f" {name} ")
            split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
            bounds, numbered = split.offsets.to_numpy(), split.values.dictionary_encode()
            ids, counts = encoder.encode(numbered.dictionary)
            places = numbered.indices.to_numpy()
            for k in range(0, len(texts), _ROWS_OUT):
                rows = bounds[k : k + _ROWS_OUT + 1]
                parts = places[rows[0] : rows[-1]]
                ends = np.concatenate(([0], np.cumsum(counts[parts])))[rows - rows[0]] * width
                data = [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(gather(ids, counts, parts).astype(f"<u{width}"))]
                doc_ids = block.column("doc_id").slice(k, _ROWS_OUT).combine_chunks()
                yield pa.RecordBatch.from_arrays([doc_ids, pa.Array.from_buffers(pa.binary(), len(rows) - 1, data)], ["doc_id", "ids"])

    return run


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of all batches, in tables that hold few bytes."""
    held, size = [], 0
    for batch in batches:
        for k in range(0, batch.num_rows, _ROWS_OUT):
            held.append(batch.slice(k, _ROWS_OUT))
            size += held[-1].nbytes
            if size >= _BLOCK_BYTES:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def encode_texts(docs: DataFrame, tokenizer: str | None = None, special: bool = True, width: int = 4) -> DataFrame:
    """``doc_id`` and token ``ids`` (little-endian unsigned numbers of ``width`` bytes)
    of each row of ``docs``. ``tokenizer`` is a definition file of about 2 MB, whatever
    the corpus, and travels with the job's code."""
    definition = tokenizer_file(tokenizer, VOCABULARY).read_text()
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_encode(definition, special, width), "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``: the tokens of its ``ids``, word ends included,
    with a space between them. Null ids give an empty text."""
    parsed = json.loads(tokenizer_file(tokenizer, VOCABULARY).read_text())
    names = {i: token for token, i in parsed["model"]["vocab"].items()} | {t["id"]: t["content"] for t in parsed["added_tokens"]}
    table = [names.get(k, "") for k in range(max(names) + 1)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(table)
        for batch in batches:
            for k in range(0, batch.num_rows, _ROWS_OUT):
                some = batch.slice(k, _ROWS_OUT)
                packed = [x.as_py() or b"" for x in some.column("ids")]
                bounds = np.cumsum([0, *map(len, packed)]) // 4
                taken = tokens.take(pa.array(np.frombuffer(b"".join(packed), dtype="<u4")))
                lists = pa.ListArray.from_arrays(bounds.astype(np.int32), taken)
                yield some.append_column("decoded", pc.binary_join(lists, " "))

    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField("decoded", StringType())]))


def word_token_report(spark: SparkSession, base: str) -> DataFrame:
    """Encode ``documents``, decode the ids, and give digests of both."""
    return decode_ids(encode_texts(read(spark, base, "documents"))).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
