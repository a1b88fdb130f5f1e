"""Jobs in a session that leaves the number of shuffle partitions to Spark."""

from __future__ import annotations

from sellwise.llm import byte_tokens, packing, repeated_passages, token_files
from sellwise.llm.near_duplicates import near_duplicates
from sellwise.llm.near_vectors import near_duplicate_vectors

DOCUMENTS = "doc_id long, text string"


def test_near_duplicates(plain):
    docs = plain.createDataFrame([(1, "one two three four five"), (2, "One two three four five")], DOCUMENTS)
    assert sorted((r.doc_id, r.component_id) for r in near_duplicates(docs).collect()) == [(1, 1), (2, 1)]


def test_byte_tokens(plain):
    assert byte_tokens.encode_texts(plain.createDataFrame([(1, "a")], DOCUMENTS), {b"a": 0}).columns == ["doc_id", "ids"]


def test_near_vectors(plain):
    vectors = plain.createDataFrame([(1, [1.0, 0.0], "a"), (2, [1.0, 0.01], "a")], "vec_id long, embedding array<double>, label string")
    assert sorted((r.vec_id, r.component_id) for r in near_duplicate_vectors(vectors).collect()) == [(1, 1), (2, 1)]


def test_repeated_passages(plain):
    text = "".join(map(str, range(100)))
    cut = repeated_passages.cut_repeats(plain.createDataFrame([(1, text), (2, text)], DOCUMENTS))
    assert sorted((r.doc_id, r.n_removed) for r in cut.collect()) == [(1, 0), (2, len(text))]


def test_packing(plain):
    pieces = plain.createDataFrame([(1, 0, 2), (2, 0, 3)], "doc_id long, piece int, length long")
    assert {r.sequence_id for r in packing.pack(pieces, capacity=5).collect()} == {0}


def test_token_files(plain, scratch):
    token_files.write_token_files(plain.createDataFrame([(1, "Hello there")], DOCUMENTS), f"{scratch}/files")
    assert token_files.read_token_files(plain, f"{scratch}/files").count() == 1
