"""Mixing sources to target weights.

The words of each source are laid end to end and cut into blocks of one
length. A recipe gives each source a number of words to take, from none to
``MAX_PASSES`` times what it has. The mix is a list of slots, split over output
shards:

1. how many slots of a shard each source fills is drawn at random, multinomial
   under the condition that all shards together meet the recipe;
2. the slots of a source run through its blocks in a pseudorandom order that is
   computed slot by slot (a keyed permutation of the block numbers), another
   one for each pass;
3. slots and documents meet in a join on the block number.

Every draw depends only on the seed and the rows, so reruns give the same mix.
No task holds more than a shard or a few thousand documents, however large a
source is. Only the recipe, one row per source, passes through the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifemart.llm.words import mix
from lifemart.operators.staging import stage

WORD = r"[^\x20\x09-\x0D]+"
MAX_PASSES = 3
BLOCK_WORDS = 1024
SHARD_SLOTS = 16_384
#: Slots that one draw chooses from.
DRAW_SLOTS = 900_000_000
#: Documents whose places in their source are summed up in one group.
CHUNK_DOCS = 4096


def fill_targets(sizes: list[int], weights: list[float], most: float = MAX_PASSES) -> list[float]:
    """Share the sum of ``sizes`` by weight; what a source can't take, at ``most`` times its size, goes to the others."""
    targets = [0.0] * len(sizes)
    left, free = float(sum(sizes)), set(range(len(sizes)))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] > most * sizes[i]}
        for i in full or free:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free -= full
    return targets


def permute(index: np.ndarray, size: int, key: int, backwards: bool = False) -> np.ndarray:
    """Places of ``index`` in a pseudorandom order of 0 to ``size`` - 1.

    A Feistel network reorders the next power of four; results beyond ``size``
    go through it again.
    """
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(4, dtype=np.uint64) + np.uint64(4 * key % 2**64))
    out, going = index.astype(np.uint64), np.ones(len(index), bool)
    while going.any():
        left, right = out[going] >> half, out[going] & mask
        for k in keys[::-1] if backwards else keys:
            if backwards:
                left, right = right ^ (mix(left ^ k) & mask), left
            else:
                left, right = right, left ^ (mix(right ^ k) & mask)
        out[going] = left << half | right
        going[going] = out[going] >= size
    return out.astype(np.int64)


@dataclass(frozen=True)
class Share:
    """What the mix takes from one source: its blocks, the slots they fill and the words of the last slot."""

    source: str | None
    number: int
    docs: int
    size: int
    target: float
    blocks: int
    slots: int
    last_words: int


def plan_share(source: str | None, number: int, docs: int, size: int, target: float, seed: int) -> Share:
    """Turn ``target`` words into slots; only the last slot may be cut short."""
    take, blocks = min(round(target), MAX_PASSES * size), -(-size // BLOCK_WORDS)
    if not take:
        return Share(source, number, docs, size, target, blocks, 0, 0)
    passes, rest = divmod(take, size)
    if not rest:
        return Share(source, number, docs, size, target, blocks, passes * blocks, BLOCK_WORDS)
    # The source's last block may lack words; where it lies in the order decides how many slots the rest needs.
    lack = blocks * BLOCK_WORDS - size
    short_at = int(permute(np.array([blocks - 1]), blocks, pass_key(seed, number, passes), backwards=True)[0])
    slots = -(-rest // BLOCK_WORDS)
    if slots > short_at:
        slots = max(short_at + 1, -(-(rest + lack) // BLOCK_WORDS))
    before = (slots - 1) * BLOCK_WORDS - (lack if short_at < slots - 1 else 0)
    return Share(source, number, docs, size, target, blocks, passes * blocks + slots, rest - before)


def pass_key(seed: int, number: int, passes: int) -> int:
    """Key of the block order that source ``number`` has in one of its passes."""
    return (seed * 1_000_003 + number) * (MAX_PASSES + 1) + passes


def draw_counts(own: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """How many of each source are among ``size`` slots drawn without replacement from ``own``.

    numpy draws from fewer than 10^9 slots. More are dealt into equal groups, and
    each group gives its share of the draw.
    """
    groups = int(own.sum()) // DRAW_SLOTS + 1
    edges = np.array([[int(n) * g // groups for n in own] for g in range(groups + 1)], np.int64)
    ends = [size * int(edge.sum()) // max(1, int(own.sum())) for edge in edges]
    draws = zip(np.diff(edges, axis=0), np.diff(ends))
    return sum(rng.multivariate_hypergeometric(group, int(n), method="marginals") for group, n in draws)


def shard_counts(slots: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots of each source in all shards before ``shard`` and in it.

    The shards are halved again and again; each half's counts are one draw
    without replacement from what both have, seeded by the half's bounds, so
    every task finds the same numbers without seeing the other shards.
    """
    low, high = 0, shards
    before, own = np.zeros_like(slots), slots
    while high - low > 1:
        middle = (low + high) // 2
        total = int(own.sum())
        size = total * (middle - low) // (high - low)
        draw = draw_counts(own, size, np.random.default_rng([seed, low, high]))
        if shard < middle:
            own, high = draw, middle
        else:
            before, own, low = before + draw, own - draw, middle
    return before, own


def draw_slots(spark, shares: list[Share], seed: int) -> DataFrame:
    """All slots of the mix: shard, slot, source_no, block, and words taken from the block's start."""
    slots = np.array([share.slots for share in shares], np.int64)
    shards = max(1, -(-int(slots.sum()) // SHARD_SLOTS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                before, own = shard_counts(slots, shards, shard, seed)
                places = np.random.default_rng([seed, shard]).permutation(int(own.sum()))
                done = 0
                for share, first, count in zip(shares, before.tolist(), own.tolist()):
                    if not count:
                        continue
                    turn = np.arange(first, first + count)
                    block = np.empty(count, np.int64)
                    for passes in np.unique(turn // share.blocks).tolist():
                        now = turn // share.blocks == passes
                        key = pass_key(seed, share.number, passes)
                        block[now] = permute(turn[now] % share.blocks, share.blocks, key)
                    words = np.where(turn == share.slots - 1, share.last_words, BLOCK_WORDS)
                    columns = [np.full(count, shard), places[done : done + count], np.full(count, share.number)]
                    arrays = [pa.array(values, pa.int64()) for values in (*columns, block, words)]
                    yield pa.RecordBatch.from_arrays(arrays, ["shard", "slot", "source_no", "block", "words"])
                    done += count

    return spark.range(shards).mapInArrow(run, "shard long, slot long, source_no long, block long, words long")


def place_documents(sized: DataFrame, shares: DataFrame) -> DataFrame:
    """Add source_no, source_size, target and ``begin``, the number of words before a document in its source.

    Within a source, documents are ordered by a hash of their id and text. Places are
    summed up in chunks of about ``CHUNK_DOCS`` documents and then over the chunks.
    """
    placed = sized.join(shares, sized["source"].eqNullSafe(shares["named"])).drop("named", "docs")
    placed = placed.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "copy"), F.col("chunks"))).drop("chunks")
    chunk = Window.partitionBy("source_no", "chunk").orderBy("doc_id", "copy")
    chunks = placed.groupBy("source_no", "chunk").agg(F.sum("size").alias("chunk_size"))
    source = Window.partitionBy("source_no").orderBy("chunk")
    starts = chunks.select("source_no", "chunk", (F.sum("chunk_size").over(source) - F.col("chunk_size")).alias("start"))
    rows = chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = placed.withColumn("inside", F.sum("size").over(rows) - F.col("size"))
    return (
        inside.join(starts, ["source_no", "chunk"])
        .withColumn("begin", F.col("start") + F.col("inside"))
        .drop("chunk", "start", "inside")
    )


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), seed: int = 20) -> DataFrame:
    """What the mix takes from every document.

    ``docs`` has doc_id, text and source. Sources in order of their code points,
    null last, get ``weights`` in turn, again and again. Returns doc_id, size
    (words), source_size, target (words to take from the source), taken (words
    taken, repeats counted) and ``spans``: array<struct<shard, slot, start,
    length>> of the document's words in the mix. Documents without words, null
    texts among them, are never taken from; repeated rows and rows with a null id
    are documents of their own.
    """
    return take_words(docs, weights, seed).drop("copy")


def take_words(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), seed: int = 20) -> DataFrame:
    """The columns of ``mix_sources`` and ``copy``, a hash of the text that tells rows without an id apart."""
    spark = docs.sparkSession
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    sized = docs.select("doc_id", F.xxhash64("text").alias("copy"), "source", size.alias("size"))
    sized = stage(sized.withColumn("row_no", F.monotonically_increasing_id()))
    # One row per source: the recipe is as long as the list of sources.
    totals = sized.groupBy("source").agg(F.count(F.lit(1)).alias("docs"), F.sum("size").alias("size")).collect()
    totals.sort(key=lambda row: (row["source"] is None, row["source"] or ""))
    targets = fill_targets([row["size"] for row in totals], [weights[i % len(weights)] for i in range(len(totals))])
    shares = [
        plan_share(row["source"], i, row["docs"], row["size"], target, seed)
        for i, (row, target) in enumerate(zip(totals, targets))
    ]
    recipe = spark.createDataFrame(
        [(s.source, s.number, s.docs, -(-s.docs // CHUNK_DOCS), s.size, s.target) for s in shares],
        "named string, source_no long, docs long, chunks long, source_size long, target double",
    )
    # Written out, the recipe has a known size, by which Spark decides whether to broadcast it.
    placed = place_documents(sized, stage(recipe))
    last = F.floor((F.col("begin") + F.col("size") - 1) / BLOCK_WORDS)
    blocks = F.sequence(F.floor(F.col("begin") / BLOCK_WORDS), last)
    parts = placed.where("size > 0").withColumn("block", F.explode(blocks))
    # Spark takes the slots, made from a short list of shards, for a small table and would broadcast them.
    drawn = parts.join(draw_slots(spark, shares, seed).hint("merge"), ["source_no", "block"], "left")
    start = F.greatest(F.col("block") * BLOCK_WORDS, F.col("begin"))
    end = F.least(F.col("block") * BLOCK_WORDS + F.col("words"), F.col("begin") + F.col("size"))
    span = F.struct("shard", "slot", (start - F.col("begin")).alias("start"), (end - start).alias("length"))
    taken = drawn.groupBy("row_no", "doc_id", "copy", "size", "source_size", "target").agg(
        F.sort_array(F.collect_list(F.when(F.col("words").isNotNull() & (end > start), span))).alias("spans")
    )
    # Documents without words are in no block, and none of them meets another.
    nothing = placed.where("size = 0").withColumn("spans", F.array().cast(taken.schema["spans"].dataType))
    taken = taken.unionByName(nothing.select(taken.columns))
    words = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["length"])
    return taken.select("doc_id", "copy", "size", "source_size", "target", words.alias("taken"), "spans")


def mixed_text(text: str, spans: list[tuple[int, int]]) -> str:
    """The words of ``text`` that lie in ``spans`` (start, length), in order; words taken again follow behind a blank line."""
    words = [found.span() for found in re.finditer(WORD, text)]
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length in spans:
        edges[start] += 1
        edges[start + length] -= 1
    times, parts = np.cumsum(edges[:-1]), []
    for turn in range(int(times.max(initial=0))):
        bounds = np.flatnonzero(np.diff(np.concatenate([[0], times > turn, [0]])))
        runs = zip(bounds[::2].tolist(), bounds[1::2].tolist())
        parts.append("\n".join(text[words[first][0] : words[last - 1][1]] for first, last in runs))
    return "\n\n".join(parts)


def mix_documents(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, source, n_chars and any other columns) with the texts that the mix takes.

    Documents that it takes nothing from are left out. Rows that share a text and
    an id, or a text and no id, get the same words.
    """
    # Hashes are never null, so rows without an id meet their spans too.
    spans = take_words(docs).where("taken > 0").select(F.xxhash64("doc_id").alias("id"), "copy", "spans")
    named = docs.select(F.xxhash64("doc_id").alias("id"), F.xxhash64("text").alias("copy"), F.struct("*").alias("row"))
    joined = named.join(spans.dropDuplicates(["id", "copy"]), ["id", "copy"])

    @F.arrow_udf("string")
    def take(texts: pa.Array, spans: pa.Array) -> pa.Array:
        places = ([(s["start"], s["length"]) for s in each.as_py()] for each in spans)
        return pa.array((mixed_text(text.as_py(), own) for text, own in zip(texts, places)), pa.string())

    mixed = joined.select("row", take("row.text", "spans").alias("mixed"))
    new = {"text": F.col("mixed"), "n_chars": F.length("mixed").cast("long")}
    return mixed.select(*(new.get(name, F.col("row")[name]).alias(name) for name in docs.columns))
