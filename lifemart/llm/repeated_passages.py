"""Removing passages that repeat anywhere in the corpus.

A byte goes if it lies in a stretch of ``LENGTH`` bytes that also starts at
another place, in the same document or any other. Which stretches repeat is
settled exactly, in steps that leave less and less text to look at:

1. The rarest-looking ``GRAM`` bytes of each stretch are its anchor. Equal
   stretches have equal anchors, and neighbouring stretches mostly share theirs,
   so a text becomes a short list of runs: an anchor's hash and a 128-bit hash of
   all the text around it that its stretches cover. Where a few words are said over
   and over, equal runs follow each other; they are one run that counts several times.
2. Runs with an anchor that occurs once are unique; runs whose whole text occurs
   twice are repeated from end to end.
3. Only runs that agree in part are left, where copies begin, end or differ. Their
   distinct texts are brought together by anchor, and a run-length compressed
   index finds the longest match of each position. Stretches of an anchor with
   more than ``MANY`` distinct texts are counted one by one instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lifemart.llm.run_length_index import RunLengthIndex
from lifemart.llm.words import mix
from lifemart.operators.staging import stage

LENGTH = 200
GRAM = 32
#: Distinct texts around one anchor that one index may hold.
MANY = 2048
#: Bytes that an index takes in before the next one begins.
INDEX_BYTES = 500_000

_BASE = 0x9E3779B97F4A7C15
_PLACE_BITS = 20
#: Texts are read in parts of this many bytes, so that places in a part fit in ``_PLACE_BITS``.
_PART = (1 << _PLACE_BITS) - LENGTH
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_POWERS = np.cumprod(np.append(np.uint64(1), np.full(1 << _PLACE_BITS, _BASE, np.uint64)))


def _stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from ``starts`` to ``ends``, wherever they lie, from running sums over a part."""
    return mix((sums[ends] - sums[starts]) * _POWERS[(1 << _PLACE_BITS) - starts])


def _running_sums(data: bytes) -> np.ndarray:
    values = _BYTES[np.frombuffer(data, np.uint8)] * _POWERS[: len(data)]
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])


def find_runs(data: bytes) -> np.ndarray:
    """Runs of stretches with one anchor.

    Rows of start, number of stretches, how many equal runs follow each other from
    there, anchor hash and the halves of a 128-bit text hash.
    """
    found = [np.empty((0, 6), np.int64)]
    for begin in range(0, len(data) - LENGTH + 1, _PART):
        part = data[begin : begin + _PART + LENGTH - 1]
        sums, places = _running_sums(part), np.arange(len(part) - GRAM + 1)
        grams = _stretch_hashes(sums, places, places + GRAM)
        # The smallest hash in reach of each stretch, with its place in the low bits.
        low = np.uint64((1 << _PLACE_BITS) - 1)
        least, width, reach = (grams & ~low) | places.astype(np.uint64), 1, LENGTH - GRAM + 1
        while width < reach:
            step = min(width, reach - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        anchors = (least & low).astype(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
        ends = np.append(starts[1:], len(anchors))
        bounds = zip(starts.tolist(), (ends + LENGTH - 1).tolist())
        texts = np.frombuffer(b"".join([xxhash.xxh3_128_digest(part[a:b]) for a, b in bounds]), np.int64).reshape(-1, 2)
        alike = np.stack([ends - starts, grams[anchors[starts]].view(np.int64), *texts.T], axis=1)
        first = np.flatnonzero(np.concatenate([[True], (alike[1:] != alike[:-1]).any(axis=1)]))
        times = np.diff(np.append(first, len(alike)))
        n, *rest = alike[first].T
        found.append(np.stack([starts[first] + begin, n, times, *rest], axis=1))
    return np.concatenate(found)


def repeated_starts(contexts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of stretches that repeat within ``contexts``: number of the context, first start and number of starts."""
    index = RunLengthIndex(contexts)
    repeats = np.concatenate([[0], index.match_lengths() >= LENGTH, [0]]).astype(np.int8)
    edges = np.diff(repeats)
    first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    context = np.searchsorted(index.starts, first, side="right") - 1
    return context, first - index.starts[context], last - first


def _runs(texts: DataFrame) -> DataFrame:
    """All runs of all texts: id, copy, start, n, times, anchor, and content and check, the halves of the text's hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                found = [find_runs(text.as_py()) for text in rows.column(2)]
                owner = pa.array(np.repeat(np.arange(len(found)), list(map(len, found))))
                columns = [pa.array(c) for c in np.concatenate(found).T]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(owner), rows.column(1).take(owner), *columns],
                    ["id", "copy", "start", "n", "times", "anchor", "content", "check"],
                )

    kind = texts.schema["id"].dataType.simpleString()
    columns = "copy long, start long, n long, times long, anchor long, content long, check long"
    return texts.mapInArrow(run, f"id {kind}, {columns}")


def _contexts(partial: DataFrame, texts: DataFrame) -> DataFrame:
    """Cut the text around each run in ``partial`` out of its document."""
    wanted = partial.groupBy("id", "copy").agg(F.collect_list(F.struct("start", "n", "anchor", "many")).alias("runs"))
    cut = wanted.join(texts, ["id", "copy"]).withColumn("run", F.explode("runs"))
    context = F.substring("text", F.col("run.start") + 1, F.col("run.n") + LENGTH - 1)
    return cut.select("id", "copy", "run.*", context.alias("context"))


def _match_by_index(contexts: DataFrame) -> DataFrame:
    """Repeated ranges (id, copy, start, n) among contexts that are sorted by anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size, last = 0, None

        def found() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            context, first, n = repeated_starts(table["context"].to_pylist())
            rows = table.take(pa.array(context))
            starts = rows["start"].to_numpy() + first
            columns = [rows["id"].combine_chunks(), rows["copy"].combine_chunks(), pa.array(starts), pa.array(n)]
            return pa.RecordBatch.from_arrays(columns, ["id", "copy", "start", "n"])

        for batch in batches:
            anchors = batch.column(2).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(anchors)) + 1).tolist(), len(anchors)]
            for begin, end in zip(cuts, cuts[1:]):
                if size >= INDEX_BYTES and anchors[begin] != last:
                    yield found()
                    held, size = [], 0
                group = batch.slice(begin, end - begin)
                held.append(group)
                size += (end - begin) * 2 * LENGTH
                last = anchors[begin]
        if held:
            yield found()

    rows = contexts.select("id", "copy", "anchor", "start", "context")
    rows = rows.repartition("anchor").sortWithinPartitions("anchor")
    kind = contexts.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, copy long, start long, n long")


def _match_by_count(contexts: DataFrame) -> DataFrame:
    """Repeated stretches (id, copy, start, n = 1) among contexts, each stretch taken by itself."""
    places = contexts.withColumn("i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)))
    stretch = F.md5(F.substring("context", F.col("i") + 1, LENGTH))
    places = places.select("id", "copy", (F.col("start") + F.col("i")).alias("start"), stretch.alias("stretch"))
    twice = places.groupBy("stretch").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("stretch")
    return places.join(twice, "stretch").select("id", "copy", "start", F.lit(1).cast("long").alias("n"))


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """Every start of a repeated stretch, as ranges: id, copy, start, n. ``texts`` has id, copy and text."""
    runs = _runs(texts)
    differ = lambda name: F.min(name) != F.max(name)
    anchors = runs.groupBy("anchor").agg(
        F.sum("times").alias("times"), (differ("content") | differ("check")).alias("mixed")
    )
    shared = anchors.where("times > 1").select("anchor", "mixed")
    # Written out first, so that the join can split an anchor that very many runs have.
    shared = stage(runs.join(stage(shared), "anchor"))
    mixed = shared.where("mixed")
    contents = mixed.groupBy("anchor", "content", "check").agg(
        F.sum("times").alias("times"), F.min(F.struct("id", "copy", "start", "n")).alias("one")
    )
    contents = stage(contents)
    many = contents.groupBy("anchor").agg((F.count(F.lit(1)) > MANY).alias("many"))
    twice = contents.where("times > 1").select("anchor", "content", "check")
    whole = shared.where("not mixed").unionByName(mixed.join(twice, ["anchor", "content", "check"], "left_semi"))
    # One run stands for all with its text.
    cut = _contexts(contents.join(many, "anchor").select("one.*", "anchor", "many"), texts)
    return (
        whole.select("id", "copy", "start", (F.col("n") * F.col("times")).alias("n"))
        .unionByName(_match_by_index(cut.where("not many")))
        .unionByName(_match_by_count(cut.where("many")))
    )


def _cut_out(text: bytes, ranges: list[dict]) -> tuple[bytes, list[tuple[int, int]]]:
    """What is left of ``text``, and the removed spans, joined where they touch."""
    spans: list[list[int]] = []
    for start, n in sorted((r["start"], r["n"]) for r in ranges):
        end = start + n + LENGTH - 1
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    edges = [0, *(edge for span in spans for edge in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), [tuple(span) for span in spans]


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents without their repeated passages.

    In place of the text come n_bytes of the whole text in UTF-8, ``kept`` (the
    remaining bytes in one piece) and ``spans``: array<struct<start, end>> of
    removed bytes; other columns stay, except earlier ones with these names. All
    copies of a passage go, the first too. A null text is empty; repeated rows and
    rows with a null id are documents of their own, so their texts repeat each other.
    """
    text = F.coalesce(text_col, F.lit("")).cast("binary")
    others = [name for name in docs.columns if name not in (text_col, "n_bytes", "kept", "spans")]
    # Hashes are never null, so rows without an id are found again too.
    named = F.xxhash64(id_col).alias("id"), F.xxhash64(text).alias("copy"), text.alias("text")
    own = docs.select(*named, F.struct(*others).alias("row"))
    found = repeated_ranges(own.drop("row")).groupBy("id", "copy")
    # Equal rows give equal ranges; one of each is enough for all of them.
    found = found.agg(F.collect_set(F.struct("start", "n")).alias("ranges"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                pairs = zip(rows.column(1), rows.column(2))
                kept, spans = zip(*(_cut_out(text.as_py(), ranges.as_py() or []) for text, ranges in pairs))
                sizes = pa.array([len(text.as_py()) for text in rows.column(1)], pa.int64())
                spans = [[{"start": a, "end": b} for a, b in each] for each in spans]
                spans = pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
                arrays = [rows.column(0), sizes, pa.array(kept, pa.binary()), spans]
                yield pa.RecordBatch.from_arrays(arrays, ["row", "n_bytes", "kept", "spans"])

    whole = own.join(found, ["id", "copy"], "left").select("row", "text", "ranges")
    added = T.StructType.fromDDL("n_bytes long, kept binary, spans array<struct<start: long, end: long>>")
    out = whole.mapInArrow(run, T.StructType([*whole.select("row").schema, *added]))
    return out.select("row.*", "n_bytes", "kept", "spans")


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, n_chars and any other columns) with repeated passages cut out of their texts.

    A character that loses some of its bytes to a passage goes with it.
    """

    @F.arrow_udf("string")
    def decode(kept: pa.Array) -> pa.Array:
        return pa.array((data.as_py().decode("utf-8", "ignore") for data in kept), pa.string())

    others = F.struct(*(name for name in docs.columns if name not in ("text", "n_chars")))
    left = remove_repeats(docs.select("doc_id", "text", others.alias("others"))).withColumn("text", decode("kept"))
    return left.select("others.*", "text", F.length("text").cast("long").alias("n_chars")).select(docs.columns)


def repeat_digests(docs: DataFrame) -> DataFrame:
    """How much of every document repeats, with a digest of what is left."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return remove_repeats(docs).select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
