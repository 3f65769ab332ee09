"""From raw documents to training sequences, in five stages.

Each stage works on all that the one before it has kept. What it returns is
written as Parquet before the next one reads it, so a run that loses machines
never goes back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lifemart.llm import mixing, near_duplicates, packing, quality_classifier, repeated_passages
from lifemart.llm.jobs import SEQUENCE_END, SEQUENCE_TOKENS, table
from lifemart.llm.token_counts import tokenizer_file
from lifemart.operators.staging import stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that do not look drawn from the labelled good ones."""
    return quality_classifier.keep_sampled(docs, table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur in several places out of all texts."""
    return repeated_passages.drop_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take words from each source according to its weight."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into training sequences."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), SEQUENCE_TOKENS, SEQUENCE_END)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for _, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir))
    return docs
