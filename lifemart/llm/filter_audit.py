"""What each of several document filters removes by itself, and what it removes after the others.

Word statistics come from a sparse document-term matrix:

1. Tasks count the words of some documents each and write them as a shard in
   compressed sparse rows, with a vocabulary of its own.
2. All vocabularies together give the dictionary, in which each word has one
   number, and the shards take these numbers over.
3. The sum of a row is the number of a document's words, and its nonzero entries
   are the distinct ones.

The filters: A fewer than 50 words; B fewer than 65% distinct words; C more than 5%
capitals A to Z; D one of the characters #$%&*|; E the text of a document with a
smaller id.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lifemart.llm.words import word_numbers
from lifemart.operators.ranking import global_index
from lifemart.operators.staging import stage

FILTERS = "ABCDE"
#: Words that one shard of the matrix counts, unless a single document has more.
SHARD_WORDS = 2_000_000

_SHARD = [("offsets", pa.int32()), ("terms", pa.int32()), ("counts", pa.int32()), ("words", pa.string())]


def local_shards(docs: DataFrame) -> DataFrame:
    """Shards of ``docs`` (row, text): rows, offsets, terms, counts and words, the terms' spelling."""
    schema = T.StructType([T.StructField("rows", T.ArrayType(docs.schema["row"].dataType))])
    schema = T.StructType([*schema, *T.StructType.fromDDL("offsets array<int>, terms array<int>, counts array<int>, words array<string>")])

    def shard(rows: list[pa.Array], texts: list[np.ndarray], words: list[bytes]) -> pa.RecordBatch:
        owner = np.repeat(np.arange(len(texts)), list(map(len, texts)))
        width = max(1, len(words))
        cells, counts = np.unique(owner * width + np.concatenate(texts), return_counts=True)
        offsets = np.searchsorted(cells, np.arange(len(texts) + 1) * width)
        whole = [pa.concat_arrays(rows)]
        columns = offsets, cells % width, counts, pa.array(words, pa.binary()).cast(pa.string())
        whole += [pa.array(column, kind) for column, (_, kind) in zip(columns, _SHARD)]
        lists = [pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column) for column in whole]
        return pa.RecordBatch.from_arrays(lists, schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, texts, numbers, size = [], [], defaultdict(count().__next__), 0
        for batch in batches:
            begin = 0
            for at, text in enumerate(batch.column(1), 1):
                texts.append(word_numbers(text.as_py(), numbers))
                size += len(texts[-1])
                if size >= SHARD_WORDS:
                    yield shard([*rows, batch.column(0).slice(begin, at - begin)], texts, list(numbers))
                    rows, texts, numbers, size, begin = [], [], defaultdict(count().__next__), 0, at
            if begin < batch.num_rows:
                rows.append(batch.column(0).slice(begin))
        if texts:
            yield shard(rows, texts, list(numbers))

    return docs.select("row", "text").mapInArrow(run, schema)


def term_matrix(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The document-term matrix of ``docs`` (row, text) in shards, and its dictionary (word, term).

    A shard has its documents' ``rows``, and the entries of document i from
    ``offsets[i]`` to ``offsets[i + 1]`` in ``terms`` and ``counts``.
    """
    shards = stage(local_shards(docs).withColumn("shard", F.monotonically_increasing_id()))
    places = shards.select("shard", F.posexplode("words").alias("place", "word"))
    dictionary = stage(global_index(places.select("word").distinct(), [F.col("word")]).select("word", F.col("_gidx").alias("term")))
    numbers = places.join(dictionary, "word").groupBy("shard")
    numbers = numbers.agg(F.array_sort(F.collect_list(F.struct("place", "term")))["term"].alias("numbers"))
    whole = shards.drop("words").join(numbers, "shard", "left")
    terms = F.transform("terms", lambda place: F.get("numbers", place))
    return whole.select("shard", "rows", "offsets", terms.alias("terms"), "counts"), dictionary


def row_totals(matrix: DataFrame) -> DataFrame:
    """row, n_words and n_distinct of every document: the sums and the nonzero entries of the matrix's rows."""
    row = matrix.schema["rows"].dataType.elementType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, offsets, counts in zip(*batch.columns):
                ends = offsets.values.to_numpy()
                sums = np.concatenate([[0], np.cumsum(counts.values.to_numpy())])[ends]
                columns = [rows.values, pa.array(np.diff(sums)), pa.array(np.diff(ends).astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["row", "n_words", "n_distinct"])

    schema = T.StructType([T.StructField("row", row), *T.StructType.fromDDL("n_words long, n_distinct long")])
    return matrix.select("rows", "offsets", "counts").mapInArrow(run, schema)


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """id, part and fails (the letters of the filters that the document fails) of every row.

    A null text is empty and a null part an empty string. Rows that share an id are
    documents of their own, and no copies of each other; those without an id are never E.
    """
    text = F.coalesce(text_col, F.lit(""))
    row = F.struct(
        F.col(id_col).alias("id"),
        F.coalesce(part_col, F.lit("")).alias("part"),
        F.sha2(text.cast("binary"), 256).alias("copy"),
        (100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text)).alias("capitals"),
        text.rlike("[#$%&*|]").alias("symbols"),
    )
    matrix, _ = term_matrix(docs.select(row.alias("row"), text.cast("binary").alias("text")))
    totals = stage(row_totals(matrix).select("row.*", "n_words", "n_distinct"))
    copies = totals.groupBy("copy").agg(F.min("id").alias("smallest"), F.count(F.lit(1)).alias("n"))
    judged = totals.join(copies.where("n > 1").drop("n"), "copy", "left")
    conditions = {
        "A": F.col("n_words") < 50,
        "B": 100 * F.col("n_distinct") < 65 * F.col("n_words"),
        "C": F.col("capitals"),
        "D": F.col("symbols"),
        "E": F.col("id") > F.col("smallest"),
    }
    return judged.select("id", "part", F.concat(*(F.when(test, name).otherwise("") for name, test in conditions.items())).alias("fails"))


def audit_orders(failed: DataFrame, labels: DataFrame, label_id: str = "doc_id") -> DataFrame:
    """Counts for every part, order of the filters and step; ``failed`` as ``failed_filters`` returns it.

    Of each part's documents: kept after the step, removed by it, redundant (failing
    its filter, removed before), unique_fails (failing its filter only), good_lost and
    toxic_lost among the removed, and shapley, what the filter removes over all orders.
    A label that occurs in several rows counts if any of them says so.
    """
    marked = lambda name: F.coalesce(F.max(F.col(name) == 1), F.lit(False)).alias(name)
    labels = labels.groupBy(F.col(label_id).alias("id")).agg(marked("quality"), marked("toxic"))
    cases = failed.join(labels, "id", "left").groupBy("part", "fails")
    cases = cases.agg(F.count(F.lit(1)).alias("n"), F.count_if("quality").alias("good"), F.count_if("toxic").alias("toxic"))
    # A part has at most one case for each set of filters.
    parts = cases.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("cases"))
    orders = F.split(F.lit(" ".join(map("".join, permutations(FILTERS)))), " ")
    steps = parts.withColumn("filter_order", F.explode(orders))
    steps = steps.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    own = F.substring("filter_order", F.col("step"), F.lit(1))
    earlier = F.substring("filter_order", F.lit(1), F.col("step") - 1)

    def total(name: str, test) -> Column:
        return F.aggregate("cases", F.lit(0).cast("long"), lambda sum_, c: sum_ + F.when(test(c["fails"]), c[name]).otherwise(0))

    left = lambda fails: F.call_function("translate", fails, earlier, F.lit("")) == fails
    removed = lambda fails: fails.contains(own) & left(fails)
    # Of the filters that a document fails, each comes first in the same number of orders.
    n_orders = len(list(permutations(FILTERS)))
    share = lambda c: F.when(c["fails"].contains(own), c["n"] * F.call_function("div", F.lit(n_orders), F.length(c["fails"])))
    return steps.select(
        "part",
        "filter_order",
        "step",
        total("n", lambda fails: left(fails) & ~fails.contains(own)).alias("kept"),
        total("n", removed).alias("removed"),
        total("n", lambda fails: fails.contains(own) & ~left(fails)).alias("redundant"),
        total("n", lambda fails: fails == own).alias("unique_fails"),
        total("good", removed).alias("good_lost"),
        total("toxic", removed).alias("toxic_lost"),
        F.aggregate("cases", F.lit(0).cast("long"), lambda sum_, c: sum_ + F.coalesce(share(c), F.lit(0))).alias("shapley"),
    )
