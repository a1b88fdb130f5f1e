"""Turn raw documents into packed training sequences.

Each stage reads the documents that the one before it kept. The first four
return the columns they were given; the last returns the sequences.

    from corpus_pipeline import run
    run(spark, "/data/tables").write.parquet("/data/out/sequences")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellwise.llm.common import read, stage
from sellwise.llm.near_duplicates import drop_near_duplicates
from sellwise.llm.packing import pack, sequences, token_pieces
from sellwise.llm.repeated_passages import without_repeats
from sellwise.llm.secrets import redact_secrets
from sellwise.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that score as toxic."""
    return drop_toxic(docs, read(spark, base, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut passages that an earlier document has; texts left empty go."""
    return without_repeats(docs)


def secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace credentials by a mark."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Tokenize and pack into sequences of 2,048 tokens."""
    return sequences(pack(stage(token_pieces(docs), "pieces")))


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``base``."""
    docs = read(spark, base, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, base), name)
    return docs
