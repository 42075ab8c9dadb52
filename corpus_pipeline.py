"""Documents to training sequences: drop toxic, repeated and benchmark texts, mask personal data, pack.

Each stage takes the session, the documents left so far and the folder of tables, and
returns the documents it keeps with unchanged columns; the last returns the pieces of
documents and their places in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrutin.llm import decontaminate, packing, pii, simhash, toxicity
from scrutin.llm.common import written
from scrutin.llm.queries import table, tokenizer


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity models, fitted on the labelled ones, score under one half."""
    model = toxicity.fit_toxicity(docs, table(spark, sf_dir, "labels"), F.lit(True))
    return model.score(docs, keep=docs.columns, name="_toxic").where("_toxic < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class (3-word shingles, at most 2 different bits)."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=2)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a 10-word passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with markers in place of personal data."""
    return pii.redact_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents and their places in sequences of 4,096 tokens."""
    return packing.pack(docs, tokenizer("word_bpe_49k.json"), capacity=4096, keep=["doc_id"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_texts),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, writing each one's result before the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
