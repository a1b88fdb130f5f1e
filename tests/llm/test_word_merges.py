"""Merging pairs over all words at once against the tokenizers library."""

from __future__ import annotations

import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from sellwise.llm.tokens import VOCABULARY
from sellwise.llm.word_merges import PairIndexEncoder, decode_ids, encode_texts, word_token_report

# Made up for the test: odd white space, case, special names and repeated letters.
TEXTS = [
    "The café, it's 42!", "", None, " á  b\t\tc\x0b\x1cd e f ", "<|endoftext|> İ Σας ΣΑΣ", "word " * 3000, "a" * 5001, "x\r\ny\u0085z",
    "foo<|endoftext|>bar<|startoftext|><|endoftext|>", "aaaaaa aaa hahahahaha banana 𝒳y ", "é é ́x", "The café, it's 42!",
]


def _tokenizer(special: bool) -> Tokenizer:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    tokenizer.encode_special_tokens = not special
    return tokenizer


@pytest.mark.parametrize("special", [True, False])
def test_ids_and_texts_equal_the_library(spark, special):
    draw = random.Random(1)
    texts = TEXTS + ["".join(draw.choice("ab 'sré1!\n\t中😀") for _ in range(60)) for _ in range(300)]
    # ``ids`` and ``decoded`` are names that the operator itself gives to columns.
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], "doc_id int, text string, ids string, decoded int")
    tokenizer = _tokenizer(special)
    found = {r.doc_id: r for r in decode_ids(encode_texts(docs, special=special)).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[k].ids, dtype="<u4").tolist() == ids, text
        assert found[k].decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_empty_table_and_repeated_rows(spark):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = encode_texts(spark.createDataFrame([(None, "a b"), (None, "a b"), (3, None)], "doc_id long, text string")).collect()
    assert sorted(len(r.ids) for r in rows) == [0, 8, 8]


def test_vocabularies_that_ask_for_an_earlier_pair_are_refused():
    # "ab" comes from a+b only after "ab"+"c" was listed.
    base = {c: k for k, c in enumerate("abc")}
    model = {"vocab": base | {"ab": 3, "abc": 4}, "merges": ["ab c", "a b"], "end_of_word_suffix": "</w>"}
    with pytest.raises(ValueError, match="before it is made"):
        PairIndexEncoder(json.dumps({"model": model, "added_tokens": []}))


def test_report_of_a_table(spark, scratch):
    spark.createDataFrame([(1, "Hello there"), (2, None)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in word_token_report(spark, scratch).collect()}
    assert (rows[1].n_tokens, rows[2].n_tokens) == (2, 0)
    assert rows[2].ids_sha256 == rows[2].decoded_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
