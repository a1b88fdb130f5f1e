"""Packing, token files and cached encoding against plain versions."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from sellwise.llm.packing import best_fit, pack, sequences, token_pieces
from sellwise.llm.token_files import decode_ranks, encode_ranks, read_token_files, write_token_files
from sellwise.llm.tokens import VOCABULARY

TEXTS = ["The café, it's 42!", "", None, " á  b\t\tc\x0b\x1cd e f ", "<|endoftext|> İ Σας ΣΑΣ", "word " * 3000, "a" * 5000, "the café, it's 42!", "x\r\ny\u0085z"]


def _ids(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def _plain_best_fit(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [k for k, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting, key=lambda k: rooms[k])] -= length
        else:
            rooms.append(capacity - length)
    return sorted(rooms)


def test_runs_match_plain_best_fit():
    draw = random.Random(4)
    for _ in range(200):
        capacity = draw.randint(1, 60)
        lengths = [draw.randint(1, capacity) for _ in range(draw.randint(0, 150))]
        filled = {}
        for length, first, n, each, sequence, offset in best_fit({x: lengths.count(x) for x in lengths}, capacity):
            for k in range(n):
                filled.setdefault(sequence + k // each, []).append((offset + k % each * length, length))
        for pieces in filled.values():
            at = 0
            for offset, length in sorted(pieces):
                assert offset == at
                at += length
            assert at <= capacity
        assert sorted(capacity - sum(n for _, n in p) for p in filled.values()) == _plain_best_fit(lengths, capacity)


def test_packed_sequences_hold_every_piece(spark):
    docs = spark.createDataFrame([(k % 7 or None, t, 1) for k, t in enumerate(TEXTS * 3)], "doc_id long, text string, length int")
    pieces = token_pieces(docs, capacity=512).cache()
    packed = pack(pieces, 512).collect()
    assert len(packed) == pieces.count()
    expected = sorted(x for t in TEXTS * 3 for x in [*_ids(t), 0])
    assert sorted(np.frombuffer(b"".join(r.ids for r in packed), dtype="<u4").tolist()) == expected
    assert all(r.ids_crc32 == zlib.crc32(r.ids) and r.start == 512 * r.piece for r in packed)
    whole = sequences(pack(pieces, 512)).collect()
    assert sum(len(r.ids) for r in whole) == 4 * len(expected) and max(len(r.ids) for r in whole) <= 2048
    assert pack(token_pieces(docs.limit(0)).cache()).count() == 0


def test_ranks_round_trip():
    for values in ([], [0], [255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1], list(range(0, 10**6, 997))):
        ranks = np.array(values, dtype=np.uint32)
        assert decode_ranks(*encode_ranks(ranks), len(ranks)).tolist() == values


def test_files_give_back_ids_in_order(spark, scratch):
    rows = [(50 - k, t) for k, t in enumerate(TEXTS)] + [(None, "no id"), (50, "again")]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), f"{scratch}/a")
    found = sorted(read_token_files(spark, f"{scratch}/a").collect(), key=lambda r: r.start)
    at = 0
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, np.array(_ids(r[1]), dtype="<u4").tobytes()))
    for row, (doc_id, text) in zip(found, ordered, strict=True):
        ids = np.frombuffer(row.ids, dtype="<u4").tolist()
        assert (row.doc_id, row.start, ids) == (doc_id, at, [*_ids(text), 2])
        at += len(ids)
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/b")
    assert read_token_files(spark, f"{scratch}/b").count() == 0
