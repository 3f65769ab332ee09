"""Phrases whose words keep company more often than chance, per language.

Capitals A to Z count as small. Texts are pieces between sentence marks or line
breaks, and words are what spaces and tabs separate in a piece. Every count is
exact and covers all texts:

1. Words are counted, then pairs of neighbours among the frequent ones. Every task
   knows the frequent words by their symbols, 8 bytes each, so a pair is two places
   in that list. A bit filter of fixed size remembers which pairs are frequent; a
   false hit costs time only.
2. Longer phrases come from suffixes. Each place in a text starts one of up to
   ``LONGEST`` words, cut at its first infrequent pair: no frequent phrase reaches
   beyond it. Pairs are counted already, so suffixes have three words or more. Those
   with the same first three words meet in one task, which keeps them only if together
   they are frequent, and adds up equal ones.
3. The suffixes are partitioned vertically: by their first three words, or by as
   many more as it takes until no prefix holds more than ``PREFIX_SUFFIXES``.
   Prefixes fill groups that fit in memory.
4. Each group builds its subtree on its own, as sorted suffixes. A phrase occurs as
   often as the leaves below it in total.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifemart.llm.words import mix, window_hashes, word_hashes, word_numbers
from lifemart.operators.staging import stage

LONGEST = 5
#: Suffixes that one group holds on average (40 bytes each), and those of one prefix at most. With so many
#: prefixes in a group, none grows to twice the average but once in 100,000 groups.
GROUP_SUFFIXES, PREFIX_SUFFIXES = 100_000, 3_000
#: Words that are counted together before they leave a task.
CHUNK_WORDS = 1_000_000
#: A filter has two to this power bits, 8 MB.
FILTER_BITS = 26

_BREAK = b"\xff"  # occurs in no UTF-8 text
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + _BREAK * 10)


def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, list, list]]:
    """Texts (lang, text) as numbers of words, 0 between pieces, some million words at a time.

    Also gives each number's symbol, a hash of language and word that is the same
    everywhere, and its language and word.
    """
    parts: list[np.ndarray] = []
    fresh = count(1)
    numbers: dict[str, defaultdict] = {}

    def chunk() -> tuple[np.ndarray, np.ndarray, list, list]:
        symbols, langs, words = [np.zeros(1, np.uint64)], [None], [None]
        order = [np.zeros(1, np.int64)]
        for lang, known in numbers.items():
            del known[_BREAK]
            order.append(np.fromiter(known.values(), np.int64, len(known)))
            # The language's hash is mixed first: "es" in German and "de" in Spanish are different words.
            symbols.append(mix(word_hashes(list(known)) + mix(word_hashes([lang.encode()]))))
            langs += [lang] * len(known)
            words += known
        place = np.argsort(np.concatenate(order))
        return np.concatenate(parts), np.concatenate(symbols)[place], [langs[i] for i in place], [words[i] for i in place]

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            known = numbers.setdefault(lang, defaultdict(fresh.__next__, {_BREAK: 0}))
            folded = text.as_py().translate(_FOLD) + _BREAK
            parts.append(word_numbers(folded.replace(_BREAK, b" " + _BREAK + b" "), known))
        if sum(map(len, parts)) >= CHUNK_WORDS:
            yield chunk()
            parts, fresh, numbers = [], count(1), {}
    if parts:
        yield chunk()


def count_words(texts: DataFrame) -> DataFrame:
    """symbol, lang, word and n of every word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for numbers, symbols, langs, words in read_chunks(batches):
            times = np.bincount(numbers, minlength=len(symbols))[1:]
            texts = pa.array(words[1:], pa.binary()).cast(pa.string())
            columns = [pa.array(symbols[1:].view(np.int64)), pa.array(langs[1:], pa.string()), texts, pa.array(times)]
            yield pa.RecordBatch.from_arrays(columns, ["symbol", "lang", "word", "n"])

    counted = texts.mapInArrow(run, "symbol long, lang string, word string, n long")
    return counted.groupBy("symbol", "lang", "word").agg(F.sum("n").alias("n"))


def bit_filter(hashes: DataFrame) -> np.ndarray:
    """A filter of fixed size that holds all of ``hashes`` (one column, hash)."""
    slot = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))
    rows = hashes.groupBy(F.floor(slot / 64).alias("slot")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[rows["slot"].to_numpy()] = rows["bits"].to_numpy()
    return bits.view(np.uint64)


def in_filter(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash is in the filter."""
    slot = hashes >> np.uint64(64 - FILTER_BITS)
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def places(frequent: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Where each symbol stands in ``frequent``, which is sorted, or -1."""
    if not len(frequent):
        return np.full(len(symbols), -1)
    place = np.minimum(np.searchsorted(frequent, symbols), len(frequent) - 1)
    return np.where(frequent[place] == symbols, place, -1)


def pair_hash(words: str) -> Column:
    """The hash of the first two symbols in an array: the first, and the second turned by one bit."""
    second = F.get(words, F.lit(1))
    return F.get(words, F.lit(0)).bitwiseXOR(F.shiftleft(second, 1).bitwiseOR(F.shiftrightunsigned(second, 63)))


def count_pairs(texts: DataFrame, frequent, least: int) -> DataFrame:
    """words (two symbols) and n of every pair of neighbours among frequent words that occurs ``least`` times."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for numbers, symbols, *_ in read_chunks(batches):
            text = places(frequent.value, symbols)[numbers]
            at = np.flatnonzero((text[:-1] >= 0) & (text[1:] >= 0))
            pairs, times = np.unique(text[at] << 32 | text[at + 1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(times)], ["pair", "n"])

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = batch.column(0).to_numpy()
            words = frequent.value[np.stack([pairs >> 32, pairs & 0xFFFFFFFF], axis=1)]
            yield pa.RecordBatch.from_arrays([_lists(words.view(np.int64)), batch.column(1)], ["words", "n"])

    counted = texts.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= least).mapInArrow(name, "words array<long>, n long")


def count_suffixes(texts: DataFrame, frequent, pairs, least: int) -> DataFrame:
    """words (an array of symbols) and n of every suffix whose first three words occur ``least`` times.

    Suffixes end before the first pair that is not frequent.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for numbers, symbols, *_ in read_chunks(batches):
            text, good = symbols[numbers], (places(frequent.value, symbols) >= 0)[numbers]
            at = np.flatnonzero(good[:-1] & good[1:])
            second = text[at + 1]
            at = at[in_filter(pairs.value, text[at] ^ (second << np.uint64(1) | second >> np.uint64(63)))]
            goes_on = np.zeros(len(text) + LONGEST, bool)
            goes_on[at] = True
            at = at[goes_on[at + 1]]
            rows = np.zeros((len(at), LONGEST), np.uint64)
            alive = np.ones(len(at), bool)
            for place in range(LONGEST):
                rows[alive, place] = text[at[alive] + place]
                alive &= goes_on[at + place]
            whole = window_hashes(rows.ravel(), LONGEST)[::LONGEST]
            _, first, times = np.unique(whole, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([_lists(rows[first].view(np.int64)), pa.array(times)], ["words", "n"])

    # All that follows needs the rows of a prefix together, so one shuffle serves it.
    prefix = F.slice("words", 1, 3)
    found = texts.mapInArrow(run, "words array<long>, n long").repartition(prefix).withColumn("prefix", prefix)
    found = found.withColumn("total", F.sum("n").over(Window.partitionBy("prefix"))).where(F.col("total") >= least)
    return found.groupBy("prefix", "words").agg(F.sum("n").alias("n")).drop("prefix")


def _lists(rows: np.ndarray) -> pa.ListArray:
    """Rows of symbols as lists, without the zeros behind the last one."""
    ends = np.concatenate([[0], np.cumsum(np.count_nonzero(rows, axis=1))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rows[rows != 0]))


def subtree_counts(words: np.ndarray, n: np.ndarray, depth: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of three words or more below the roots of a group's subtrees, and how often they occur, if ``least`` times.

    ``words`` are suffixes with zeros behind them, ``n`` their counts and ``depth``
    the lengths of the prefixes they belong to.
    """
    order = np.lexsort(words.T[::-1])
    words, n, depth = words[order], n[order], depth[order]
    begins = np.concatenate([[True], (words[1:, :2] != words[:-1, :2]).any(axis=1)])
    phrases, totals = [np.empty((0, LONGEST), np.int64)], [np.empty(0, np.int64)]
    for length in range(3, LONGEST + 1):
        begins[1:] |= words[1:, length - 1] != words[:-1, length - 1]
        nodes = np.flatnonzero(begins)
        below = np.add.reduceat(n, nodes)
        real = (below >= least) & (words[nodes, length - 1] != 0) & (depth[nodes] <= length)
        phrases.append(np.where(np.arange(LONGEST) < length, words[nodes[real]], 0))
        totals.append(below[real])
    return np.concatenate(phrases), np.concatenate(totals)


def count_phrases(suffixes: DataFrame, least: int) -> DataFrame:
    """words (an array of symbols) and n of every phrase of three words or more that occurs ``least`` times."""
    # Prefixes that hold too many suffixes are cut off as the top of the tree, and the next word divides them.
    tops, dealt, rest = [], [], suffixes
    for length in range(3, LONGEST + 1):
        prefix = F.slice("words", 1, length)
        here = rest.withColumn("prefix", prefix).withColumn("depth", F.lit(length))
        if length == LONGEST:
            dealt.append(here)
            break
        large = here.groupBy("prefix").agg(F.count(F.lit(1)).alias("held"), F.sum("n").alias("n"))
        large = stage(large.where(F.col("held") > PREFIX_SUFFIXES).drop("held"))
        dealt.append(here.join(large, "prefix", "left_anti"))
        if large.isEmpty():
            break
        tops.append(large.where(F.col("n") >= least).select(F.col("prefix").alias("words"), "n"))
        rest = here.join(large, "prefix", "left_semi").select("words", "n")
    groups = max(1, math.ceil(suffixes.count() / GROUP_SUFFIXES))

    def build(group: pa.Table) -> pa.Table:
        lists = group["words"].combine_chunks()
        words = np.zeros((len(lists), LONGEST), np.int64)
        words[np.arange(LONGEST) < lists.value_lengths().to_numpy()[:, None]] = lists.flatten().to_numpy()
        phrases, n = subtree_counts(words, group["n"].to_numpy(), group["depth"].to_numpy(), least)
        return pa.table({"words": _lists(phrases), "n": n})

    found = None
    for part in dealt:
        found = part if found is None else found.unionByName(part)
    found = found.withColumn("group", F.pmod(F.xxhash64("prefix"), F.lit(groups))).drop("prefix")
    found = found.groupBy("group").applyInArrow(build, "words array<long>, n long")
    for top in tops:
        found = found.unionByName(top)
    return found


def rank_phrases(
    docs: DataFrame, least: int = 100, top: int = 2000, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The ``top`` phrases of each language that stand out most: lang, rank, phrase, a, l, r, n and score.

    A phrase of two to five words is a candidate if it occurs ``least`` times (a),
    unless a longer one occurs as often around it. It is cut in two where that
    makes it least surprising: the parts occur l and r times, the language has n
    words, and the score is 1000 * a * n / (l * r), rounded down. Ties go to the
    phrase that occurs more often, then to the first in byte order.

    A null text is empty and a null language is ``und``. Repeated rows count each
    time. Languages without candidates have no rows.
    """
    lang, text = F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).cast("binary")
    texts, context = docs.select(lang, text.alias("text")), docs.sparkSession.sparkContext
    words = stage(count_words(texts))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    words = words.where(F.col("n") >= least)
    frequent = context.broadcast(np.sort(words.select("symbol").toArrow()["symbol"].to_numpy().view(np.uint64)))
    pairs = stage(count_pairs(texts, frequent, least))
    known = context.broadcast(bit_filter(pairs.select(pair_hash("words").alias("hash"))))
    suffixes = stage(count_suffixes(texts, frequent, known, least))
    phrases = stage(pairs.unionByName(count_phrases(suffixes, least)))

    # An occurrence of a longer phrase holds one of each phrase in it, so comparing with one more word is enough.
    size = F.size("words")
    inner = F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1)))
    around = phrases.where(size > 2).select(inner.alias("words"), "n").groupBy("words").agg(F.max("n").alias("longer"))
    alone = F.col("longer").isNull() | (F.col("longer") < F.col("a"))
    candidates = phrases.withColumnRenamed("n", "a").join(around, "words", "left").where(alone).drop("longer")
    spelled = candidates.select("*", F.posexplode("words").alias("place", "symbol")).join(words.drop("n"), "symbol")
    spelled = spelled.groupBy("words", "a", "lang").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("spelled"))
    spelled = spelled.withColumn("phrase", F.array_join("spelled.word", " ")).drop("spelled").join(totals, "lang")

    counts = phrases.unionByName(words.select(F.array("symbol").alias("words"), "n"))
    cuts = spelled.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.withColumn("first", F.slice("words", F.lit(1), F.col("k")))
    cuts = cuts.withColumn("rest", F.slice("words", F.col("k") + 1, size - F.col("k")))
    cuts = cuts.join(counts.select(F.col("words").alias("first"), F.col("n").alias("l")), "first")
    cuts = cuts.join(counts.select(F.col("words").alias("rest"), F.col("n").alias("r")), "rest")
    exact = lambda name: F.col(name).cast("decimal(18,0)")
    score = F.call_function("div", F.lit(1000) * exact("a") * exact("n"), exact("l") * exact("r"))
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
