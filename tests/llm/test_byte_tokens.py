"""Byte-level encoding against the tiktoken library, and back to the text."""

from __future__ import annotations

import tiktoken

from sellwise.llm.byte_tokens import decode_ids, encode_texts, read_ranks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = ["The café, it's 42!", "", None, " á  b\t\tc\x0b\x1cd \n\n e ", "<|endoftext|> 동부 🙂", "word " * 3000, "a" * 3000, "The café, it's 42!"]


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    ranks = read_ranks()
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    rows = {r.doc_id: r for r in decode_ids(encode_texts(docs, ranks), ranks).collect()}
    assert len(rows) == len(TEXTS)
    for k, text in enumerate(TEXTS):
        assert list(rows[k].ids) == library.encode_ordinary(text or "")
        assert bytes(rows[k].decoded) == (text or "").encode()


def test_no_rows(spark):
    ranks = read_ranks()
    assert decode_ids(encode_texts(spark.createDataFrame([], "doc_id long, text string"), ranks), ranks).count() == 0
