"""From raw documents to token ids: the text operators in the order a training corpus needs them.

Each stage takes what the one before kept, written as Parquet in between, so a
stage can be run again without repeating the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricebands.llm.bpe import decode_documents, encode_documents
from pricebands.llm.contamination import drop_contaminated
from pricebands.llm.language import keep_identified
from pricebands.llm.personal_data import redact_documents
from pricebands.llm.simhash import keep_one_per_group
from pricebands.session import scratch_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a clear language."""
    return keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return keep_one_per_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts."""
    return redact_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, and whether they decode to it again."""
    coded = decode_documents(encode_documents(docs))
    return coded.selectExpr("doc_id", "token_ids", "size(token_ids) AS n_tokens",
                            "decoded = cast(coalesce(text, '') AS binary) AS round_trip")


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", redact_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the encoded corpus."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
