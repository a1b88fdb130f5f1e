"""Aligned tokens against a walk over both token lists, byte by byte."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sellwise.llm.token_alignment import BYTE_TOKENIZER, PIECE_TOKENIZER, align_tokens, alignment_report, last_of_group
from sellwise.llm.word_merges import byte_characters

# Made up for the test: white space of all kinds, names of special tokens, marks that a piece spells differently.
TEXTS = [
    "", None, " ", "  ", "a ", "a  ", " a", "\n a\n  b  c \n", "x   b", "<|endoftext|> </s> <s>", "a▁b", "tab\t x", "é́ 中文 😀",
    "<0x41>", "a" * 3000, "a\x1c  b", "The same words, twice.", "The same words, twice.",
]


def _ranges(ids, spelled):
    ends = np.cumsum([len(spelled(i)) for i in ids]).tolist()
    return list(zip([0, *ends], ends, ids, strict=False))


def _plain(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a_side = Tokenizer.from_file(os.path.join(folder, BYTE_TOKENIZER))
    a_side.encode_special_tokens = True
    b_side = SentencePieceProcessor(model_file=os.path.join(folder, PIECE_TOKENIZER))
    byte = {c: b for b, c in enumerate(byte_characters())}

    def a_bytes(i):
        return bytes(byte[c] for c in a_side.id_to_token(i))

    def b_bytes(i):
        piece = b_side.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x..>", piece) else piece.replace("▁", " ").encode()

    found, counts = [], Counter()
    for text in texts:
        a = _ranges(a_side.encode(f" {text}", add_special_tokens=False).ids if text else [], a_bytes)
        b = _ranges(b_side.encode(text) if text else [], b_bytes)
        if not text or {b"".join(a_bytes(x[2]) for x in a), b"".join(b_bytes(x[2]) for x in b)} != {f" {text}".encode()}:
            found.append(None)
            continue
        links = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
        cuts = [0, *sorted({x[1] for x in a} & {y[1] for y in b})]
        groups = ["|".join(",".join(str(x[2]) for x in side if lo < x[1] <= hi) for side in (a, b)) for lo, hi in zip(cuts, cuts[1:], strict=False)]
        counts.update(links)
        found.append((len(a), len(b), links, groups))
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [
        (0, 0, 0, 0, 0, 0, "")
        if x is None
        else (x[0], x[1], len(x[3]), len(x[2]), sum(counts[link] == highest[link[1]] for link in x[2]), sum(counts[link] for link in x[2]), ";".join(x[3]))
        for x in found
    ]


def test_alignment_equals_plain_walk(spark):
    draw = random.Random(1)
    texts = TEXTS + ["".join(draw.choice("ab 'sré1! \n\t中😀 ") for _ in range(40)) for _ in range(300)]
    docs = spark.createDataFrame([(k, t, 5) for k, t in enumerate(texts)], "doc_id long, text string, pairs int").repartition(3)
    found = sorted(align_tokens(docs).collect())
    assert [tuple(r)[1:] for r in found] == _plain(texts)
    assert found[0].groups == "" and found[10].n_a == 0  # the mark for a space does not come back as itself


def test_pointers_reach_the_end_of_each_group():
    draw = random.Random(2)
    for _ in range(200):
        length = draw.randint(1, 200)
        ends = [sorted({length, *(draw.randint(1, length) for _ in range(draw.randint(0, 60)))}) for _ in range(2)]
        shared = sorted(set(ends[0]) & set(ends[1]))
        for side, last in zip(ends, last_of_group(*map(np.array, ends)), strict=True):
            assert [ends[1][k] for k in last] == [next(s for s in shared if s >= e) for e in side]


def test_empty_table_and_report(spark, scratch):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    spark.createDataFrame([(1, "Hello there"), (None, None)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in alignment_report(spark, scratch).collect()}
    assert len(rows[1].groups_sha256) == 64 and rows[None].groups_sha256 == ""
