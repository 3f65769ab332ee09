"""Classes of near-duplicate documents.

Documents are near duplicates if their sets of five-word windows have a Jaccard
similarity of 0.8 or more, or if a chain of such pairs joins them.

1. Each text gets a DartMinHash signature. Texts with equal window sets are one
   from here on, so any number of exact copies costs no more than one text.
2. Signatures are cut into bands. Texts that share a band are candidates;
   linking each to the smallest text of its band gives rough groups.
3. Each rough group is one cell, in which signatures tell what to compare and
   the window sets themselves decide. A group that outgrows ``CELL_SIZE`` is
   dealt out by bands instead, and a band that is still too large in parts.
   Whatever such parts leave outside the band's largest class is then compared
   with all of the band, two blocks at a time, so no pair of candidates goes
   unseen.

A cell returns at most one link per text, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifemart.operators.components import connected_components
from lifemart.llm.dart_minhash import signatures
from lifemart.llm.words import window_hashes, word_hashes
from lifemart.operators.staging import stage

WINDOW = 5
SIMILARITY = 0.8
#: Two texts as similar as that share a band but for one case in 3000.
BANDS, BAND_ROWS = 20, 5
#: Windows that a cell holds, counting 1000 more for each text.
CELL_SIZE = 5_000_000
#: Signatures of texts at the limit of similarity agree in fewer coordinates once in 10,000 cases.
SURE_SHARE = 0.64


def window_set(text: bytes) -> np.ndarray:
    """Hashes of the distinct five-word windows of ``text``; a shorter text is one window."""
    words = word_hashes(text.split())
    return np.unique(window_hashes(words, min(WINDOW, max(1, len(words)))))


def sign(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id, copy (a hash of the text), n_windows, key (a hash of the window set) and signature of every text."""
    k = BANDS * BAND_ROWS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                ids, copies, texts = (column.slice(at, 100) for column in batch.columns)
                sets = [window_set(text.as_py()) for text in texts]
                sizes = np.array(list(map(len, sets)))
                elements = np.concatenate(sets)
                rows = np.repeat(np.arange(len(sets)), sizes)
                signed = signatures(elements, np.ones(len(elements)), rows, len(sets), k).astype(np.uint32)
                keys = np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(sets) + 1, dtype=np.int32) * k), pa.array(signed.view(np.int32).ravel())
                )
                yield pa.RecordBatch.from_arrays(
                    [ids, copies, pa.array(sizes.astype(np.int64)), pa.array(keys), lists],
                    ["id", "copy", "n_windows", "key", "signature"],
                )

    text = F.coalesce(text_col, F.lit("")).cast("binary")
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("copy"), text.alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, copy long, n_windows long, key long, signature array<int>")


def similar_classes(texts: list[bytes], signed: np.ndarray, asks: np.ndarray) -> np.ndarray:
    """The first member of each text's class, comparing texts that ask with those that don't, or all if all ask.

    Whatever the size of the cell, only texts that share a band are compared. Texts in
    one class already are not, so dense groups settle after few comparisons.
    """
    sets = [window_set(text) for text in texts]
    sizes = np.array(list(map(len, sets)))
    _, places = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.zeros(places.max() + 1, bool)
    sets = np.split(places.astype(np.int32), np.cumsum(sizes)[:-1])
    label = np.arange(len(sets))
    asking = np.flatnonzero(asks)
    for i in asking:
        equal = signed == signed[i]
        likely = equal.reshape(len(sets), -1, BAND_ROWS).all(axis=2).any(axis=1)
        likely &= (equal.mean(axis=1) >= SURE_SHARE) & (label != label[i])
        likely[asking if len(asking) < len(sets) else asking[: i + 1]] = False  # are compared elsewhere, or have been
        others = np.flatnonzero(likely)
        if not len(others):
            continue
        own[sets[i]] = True
        shared = np.array([np.count_nonzero(own[sets[j]]) for j in others])
        own[sets[i]] = False
        for j in others[shared >= SIMILARITY * (sizes[i] + sizes[others] - shared)]:
            first, second = sorted((label[i], label[j]))
            label[label == second] = first
    return label


def link_cells(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) inside each cell of ``members``: cell, part, id, signature and whether the text asks."""

    def link(cell: pa.Table) -> pa.Table:
        ids = cell["id"]
        signed = cell["signature"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        first = similar_classes(cell["text"].to_pylist(), signed, cell["asks"].to_numpy())
        linked = np.flatnonzero(first != np.arange(len(first)))
        return pa.table({"a": ids.take(linked), "b": ids.take(first[linked])})

    return members.join(docs, "id").groupBy("cell", "part").applyInArrow(link, "a long, b long")


def deal_out(texts: DataFrame, groups: DataFrame, bands: DataFrame) -> DataFrame:
    """Cells of the texts that have candidates: id, size, cell, part and parts (more than 1 where a band is too large)."""
    weight = F.sum("size")
    grouped = texts.select("id", (F.col("n_windows") + 1000).alias("size")).join(groups, "id")
    sizes = grouped.groupBy("root").agg(weight.alias("total"))
    sized = grouped.join(sizes, "root")
    cell = F.xxhash64(F.lit("group"), "root").alias("cell")
    whole = sized.where(F.col("total") <= CELL_SIZE)
    whole = whole.select("id", "size", cell, F.lit(0).alias("part"), F.lit(1).alias("parts"))
    large = sized.where(F.col("total") > CELL_SIZE).select("id", "size").join(bands, "id")
    parts = large.groupBy("band").agg(F.ceil(weight / CELL_SIZE).cast("int").alias("parts"))
    dealt = large.join(parts, "band")
    part = F.pmod(F.xxhash64("id", "band"), F.col("parts")).cast("int")
    return whole.unionByName(dealt.select("id", "size", F.col("band").alias("cell"), part.alias("part"), "parts"))


def outsiders(cells: DataFrame, found: DataFrame) -> DataFrame:
    """What to compare once more in cells of several parts: id, cell, part and asks.

    The texts outside a cell's largest class are dealt into blocks, those inside
    into blocks behind them. Each pair of blocks is a part of its own, but for
    pairs inside the largest class, so no part outgrows two blocks and no pair of
    texts is in two parts. The texts of the first block ask.
    """
    split = cells.where("parts > 1").join(found.withColumnRenamed("node", "id"), "id", "left")
    split = split.withColumn("root", F.coalesce("root", "id"))
    classes = split.groupBy("cell", "root").agg(F.count(F.lit(1)).alias("n"))
    largest = classes.groupBy("cell").agg(F.max(F.struct("n", "root"))["root"].alias("main"))
    split = split.join(largest, "cell").withColumn("outside", F.col("root") != F.col("main"))
    blocks = lambda inside: F.ceil(F.sum(F.when(inside, F.col("size"))) / CELL_SIZE)
    counts = split.groupBy("cell").agg(blocks(F.col("outside")).alias("n_out"), blocks(~F.col("outside")).alias("n_in"))
    split = split.join(counts.where("n_out > 0"), "cell")
    deal = lambda n: F.pmod(F.xxhash64("cell", "id"), F.col(n))
    block = F.when(F.col("outside"), deal("n_out")).otherwise(F.col("n_out") + deal("n_in"))
    last = F.col("n_out") - 1 + F.when(F.col("outside"), F.col("n_in")).otherwise(0)
    met = split.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    part = F.least("block", "other") * (F.col("n_out") + F.col("n_in")) + F.greatest("block", "other")
    return met.select("id", "cell", part.alias("part"), (F.col("block") <= F.col("other")).alias("asks"))


def classify_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id, copy (a hash of the text), class_id and kept of every row.

    Texts are known by their hashes until the classes are found, so ids may be
    null or occur more than once.
    """
    signed = stage(sign(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id()))
    # Null ids come last.
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "copy", "row")).alias("first")
    copies = stage(signed.where("n_windows > 0").groupBy("key").agg(first))
    texts = stage(signed.join(copies.select("first.row"), "row").select(F.col("copy").alias("id"), "n_windows", "signature"))
    band = lambda b: F.xxhash64(F.lit(b), F.slice("signature", b * BAND_ROWS + 1, BAND_ROWS))
    bands = texts.select("id", F.explode(F.array(*map(band, range(BANDS)))).alias("band"))
    shared = bands.groupBy("band").agg(F.min("id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    bands = stage(bands.join(shared, "band"))
    groups = connected_components(bands.select(F.col("id").alias("a"), "b"))
    cells = stage(deal_out(texts, groups.withColumnRenamed("node", "id"), bands.drop("b")))
    text = F.coalesce(text_col, F.lit("")).cast("binary")
    whole = docs.select(F.xxhash64(text).alias("id"), text.alias("text")).dropDuplicates(["id"])
    signature = texts.select("id", "signature")
    links = stage(link_cells(cells.withColumn("asks", F.lit(True)).join(signature, "id"), whole))
    found = connected_components(links)
    if not cells.where("parts > 1").isEmpty():
        again = link_cells(outsiders(cells, found).join(signature, "id"), whole)
        found = connected_components(links.unionAll(stage(again)))
    linked = copies.withColumn("node", F.col("first.copy")).join(found, "node", "left")
    linked = linked.select("key", "first", F.coalesce("root", "node").alias("root"))
    heads = linked.groupBy("root").agg(F.min("first").alias("head"))
    classed = signed.join(linked.join(heads, "root").select("key", "head"), "key", "left")
    alone = F.col("head").isNull()
    class_id = F.when(alone, F.col("id")).otherwise(F.col("head.id"))
    return classed.select("id", "copy", class_id.alias("class_id"), (alone | (F.col("row") == F.col("head.row"))).alias("kept"))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's class: id, class_id (the smallest id in it) and kept.

    One row of each class is kept, one that gives the class its id. Documents
    without words, null texts among them, are each a class of their own, and so
    are texts that resemble no other. Texts of fewer than five words are alike
    only if their words are equal. Rows that share an id, or have none, are
    documents of their own; a class has a null id only if all its rows do.
    """
    return classify_rows(docs, id_col, text_col).select(F.col("id").alias(id_col), "class_id", "kept")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each class, also where rows are equal, share an id or have none."""
    rows = classify_rows(docs, id_col, text_col).groupBy(F.xxhash64("id").alias("name"), "copy")
    rows = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("kept").alias("n_kept"))
    fewer = stage(rows.where("n_kept < n"))
    copy = F.xxhash64(F.coalesce(text_col, F.lit("")).cast("binary"))
    own = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64(id_col).alias("name"), copy.alias("copy"))
    whole = own.join(fewer, ["name", "copy"], "left_anti")
    one = own.join(fewer.where("n_kept > 0"), ["name", "copy"], "left_semi").dropDuplicates(["name", "copy"])
    return whole.unionByName(one).select("row.*")
