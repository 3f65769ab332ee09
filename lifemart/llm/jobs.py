"""Runnable jobs: each applies one operator to whole tables under a data folder and returns its full result."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifemart.llm import (
    benchmark_overlap,
    collocations,
    filter_audit,
    html_text,
    mixing,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    repeated_passages,
    token_counts,
    vector_search,
)
from lifemart.llm.token_counts import tokenizer_file

#: Training sequences have this many tokens at most; each document ends with the token SEQUENCE_END.
SEQUENCE_TOKENS, SEQUENCE_END = 2048, 1


#: Rows that go to a Python worker at once. Texts are long: Spark's own default would take ten times the memory.
ROWS_PER_BATCH = "1000"
BATCH_SETTING, BATCH_DEFAULT = "spark.sql.execution.arrow.maxRecordsPerBatch", "10000"

_shared: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Send this library to the Python workers of ``spark``, once per application, and keep their batches small.

    Most text operators run Python in their tasks, and workers elsewhere, or
    started in another folder, could not import it. A library that itself comes
    from an archive is on the workers already. A batch size that the session
    sets itself stays.
    """
    if spark.conf.get(BATCH_SETTING) == BATCH_DEFAULT:
        spark.conf.set(BATCH_SETTING, ROWS_PER_BATCH)
    context, package = spark.sparkContext, os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    if context.applicationId not in _shared and os.path.isdir(package):
        target = os.path.join(tempfile.mkdtemp(prefix="lifemart-"), "lifemart")
        context.addPyFile(shutil.make_archive(target, "zip", os.path.dirname(package), os.path.basename(package)))
    _shared.add(context.applicationId)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet file or folder of table ``name``."""
    prepare_workers(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def sampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Importance weight of every document and whether the sample of good documents keeps it."""
    return quality_classifier.sample_documents(table(spark, root, "documents"), table(spark, root, "labels"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    return token_counts.count_tokens(table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"), 4096)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces in training sequences."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    pieces = packing.pack_documents(table(spark, root, "documents"), tokenizer, SEQUENCE_TOKENS, SEQUENCE_END)
    return packing.piece_digests(pieces)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_main_text(table(spark, root, "pages").select("page_id", "url", "html"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often the mix of all sources takes each document's words."""
    return mixing.mix_sources(table(spark, root, "documents")).drop("spans")


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(table(spark, root, "documents"))


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what is left."""
    return repeated_passages.repeat_digests(table(spark, root, "documents"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five embeddings most similar to every fiftieth one, on a scale of 256 steps a unit."""
    vectors = vector_search.whole_vectors(table(spark, root, "embeddings"), 256)
    return vector_search.nearest_vectors(vectors, vectors.where(F.col("id") % 50 == 0), 5)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word statistics and the keep-or-reject verdict of every document."""
    judged = quality_rules.judge(table(spark, root, "documents"), table(spark, root, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *(name for name in judged.columns if name not in first))


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words occur together far more often than chance."""
    return collocations.rank_phrases(table(spark, root, "documents"))


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats questions or answers of the benchmark."""
    found = benchmark_overlap.find_items(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return benchmark_overlap.item_digests(found)


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove from each source, in every order."""
    failed = filter_audit.failed_filters(table(spark, root, "documents"))
    return filter_audit.audit_orders(failed, table(spark, root, "labels"))
