"""Quality by importance resampling: which documents look drawn from the good ones?

Two generative models count hashed n-grams: one over labelled good documents
(the target), one over all documents (raw). A document's importance weight is
the log of the ratio of its probabilities under the two. Gumbel noise turns
the best ``k`` weights into a sample without replacement in which each
document's odds follow its weight.

The n-grams are words, pairs of words, and both again for word shapes (how a
word ends: in small letters, capitals, digits or which marks), which say much
about documents whose words no other document has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifemart.llm.words import mix, window_hashes, word_hashes
from lifemart.operators.staging import stage

BUCKET_BITS = 13
#: Labelled documents to learn from, at most; chosen by a hash of their id.
MAX_LABELLED = 20_000

def _kind(byte: int) -> int:
    """What a byte of a word counts as in the word's shape: A, a, 0 or itself."""
    char = chr(byte)
    if byte >= 128 or char.islower():
        return ord("a")
    return ord("A") if char.isupper() else ord("0") if char.isdigit() else byte


_KINDS = bytes(map(_kind, range(256)))
_SAME_TWICE = np.uint64(1)


def ngram_buckets(text: bytes) -> np.ndarray:
    """Bucket of every n-gram of ``text``; pairs of equal words share one."""
    words = word_hashes(text.split())
    shapes = word_hashes([word[-3:] for word in text.translate(_KINDS).split()])
    pairs = window_hashes(words, 2)
    pairs[words[1:] == words[:-1]] = _SAME_TWICE
    grams = [mix(words), pairs, mix(shapes + np.uint64(1)), window_hashes(shapes, 2)]
    return (np.concatenate(grams) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def log_ratio(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of each bucket's probability in the target over that in the raw texts, with one count added everywhere."""
    share = lambda counts: np.log(counts + 1) - np.log(counts.sum() + len(counts))
    return share(target) - share(raw) if target.any() else np.zeros(len(raw))


def count_ngrams(docs: DataFrame, target: DataFrame, id_col: str, text_col: str) -> tuple[np.ndarray, np.ndarray]:
    """N-gram counts over the documents in ``target`` (a bounded list of ids) and over all documents."""
    size = 1 << BUCKET_BITS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, size), np.int64)
        for batch in batches:
            for text, good in zip(batch.column(0), batch.column(1).to_pylist()):
                own = np.bincount(ngram_buckets(text.as_py()), minlength=size)
                counts[1] += own
                if good:
                    counts[0] += own
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), *map(pa.array, counts)], ["bucket", "good", "every"])

    marked = docs.select(id_col, text_col).join(F.broadcast(target.withColumn("good", F.lit(True))), id_col, "left")
    texts = marked.select(F.coalesce(text_col, F.lit("")).cast("binary").alias("text"), "good")
    parts = texts.mapInArrow(run, "bucket long, good long, every long")
    total = np.zeros((2, size))
    # One row per bucket.
    for bucket, good, every in parts.groupBy("bucket").agg(F.sum("good"), F.sum("every")).collect():
        total[:, bucket] = good, every
    return total[0], total[1]


@dataclass(frozen=True)
class Sampler:
    """Learned weights and the noisy weight that the k-th best document has."""

    ratios: np.ndarray
    least: float
    seed: int

    def weight(self, text_col: str) -> Column:
        """Importance weight of a text; null if it has no words."""
        ratios = self.ratios

        @F.arrow_udf("double")
        def weigh(texts: pa.Array) -> pa.Array:
            buckets = (ngram_buckets(text.as_py()) for text in texts)
            return pa.array((float(ratios[b].sum()) if len(b) else None for b in buckets), pa.float64())

        return weigh(F.coalesce(text_col, F.lit("")).cast("binary"))

    def noisy(self, weight: Column, id_col: str) -> Column:
        """``weight`` plus the document's Gumbel noise, a function of its id."""
        even = (F.xxhash64(F.lit(self.seed), F.col(id_col)) / F.lit(2.0**64) + 0.5) * (1 - 2e-15) + 1e-15
        return weight - F.log(-F.log(even))

    def keeps(self, noisy: Column) -> Column:
        return F.coalesce(noisy >= self.least, F.lit(False))


def best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The middle of the widest gap among those that part good from bad weights best; everything passes without bad ones."""
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(weights, kind="stable")
    values, good = weights[order], good[order]
    right = (~good).cumsum()[:-1] / (~good).sum() + good[::-1].cumsum()[::-1][1:] / good.sum()
    gaps = np.diff(values)
    right[gaps == 0] = 0
    if not right.any():
        return -np.inf
    at = max(np.flatnonzero(right >= right.max() - 1e-12), key=lambda i: gaps[i])
    return float((values[at] + values[at + 1]) / 2)


def kth_largest(rows: DataFrame, column: str, k: int, few: int = 10_000) -> float:
    """The ``k``-th largest value of ``column``, found by counting in ever narrower ranges."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    if low is None or k <= 0:
        return np.inf
    inside = rows.where(F.col(column).isNotNull())
    while True:
        if low == high:
            return low
        if inside.count() <= few:  # bounded by ``few``
            return sorted((row[0] for row in inside.select(column).collect()), reverse=True)[k - 1]
        step = (high - low) / 1000
        part = F.least(F.floor((F.col(column) - low) / step), F.lit(999))
        counts = inside.groupBy(part.alias("part")).agg(F.count(F.lit(1)), F.min(column), F.max(column)).collect()
        for number, count, low, high in sorted(counts, reverse=True):
            if k <= count:
                break
            k -= count
        inside = inside.where(F.col(column).between(low, high))


def fit_sampler(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1
) -> tuple[Sampler, DataFrame]:
    """Learn the two models, weigh every document and find how many to draw.

    ``labels`` has ids with a quality of 1 (good) or 0 (bad) and a toxic flag;
    at most ``MAX_LABELLED`` rows, chosen by a hash of the id, are used. Four
    fifths of the good ones make the target, without those that are toxic. The
    other good ones and the bad ones show which weight parts good from bad; as
    many documents as reach it are drawn. Returns the sampler and (id, weight, noisy_weight) of every document.
    """
    known = labels.where(F.col("quality").isNotNull()).select(
        id_col,
        (F.col("quality") == 1).alias("is_good"),
        ((F.col("quality") == 1) & ~F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("is_clean"),
        (F.pmod(F.xxhash64(id_col, F.lit(seed)), F.lit(5)) > 0).alias("for_model"),
    )
    sample = stage(known.dropDuplicates([id_col]).orderBy(F.xxhash64(id_col)).limit(MAX_LABELLED))
    ratios = log_ratio(*count_ngrams(docs, sample.where("is_clean and for_model").select(id_col), id_col, text_col))
    sampler = Sampler(ratios, -np.inf, seed)
    weighed = docs.select(id_col, sampler.weight(text_col).alias("weight"))
    weights = stage(weighed.withColumn("noisy_weight", sampler.noisy(F.col("weight"), id_col)))
    held = weights.join(F.broadcast(sample.where("not (is_good and for_model)")), id_col).where("weight is not null")
    held = held.groupBy(id_col, "is_good").agg(F.min("weight").alias("weight"))  # documents may share an id
    rows = held.select("weight", "is_good").toPandas()  # at most MAX_LABELLED rows
    cut = best_cut(rows["weight"].to_numpy(float), rows["is_good"].to_numpy(bool))
    k = weights.where(F.col("weight") >= cut).count()
    return Sampler(ratios, kth_largest(weights, "noisy_weight", k), seed), weights


def sample_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Importance weight of every document and whether the sample keeps it.

    Null texts and texts without words have no weight and are not kept; repeated
    rows are kept or left together. Without labels of both kinds every document
    with words is kept.
    """
    sampler, weights = fit_sampler(docs, labels, id_col, text_col)
    return weights.withColumn("kept", sampler.keeps(F.col("noisy_weight")))


def keep_sampled(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that the sample keeps, with all their columns; texts are not shuffled."""
    sampler, _ = fit_sampler(docs, labels, id_col, text_col)
    return docs.where(sampler.keeps(sampler.noisy(sampler.weight(text_col), id_col)))
