"""Finding the questions and answers of a benchmark in documents.

A word is a run of ASCII letters and digits and of any characters beyond ASCII;
capitals A to Z count as small. Every ``WINDOW`` consecutive words of an item are
a window, and so is an item of fewer words as a whole. One Aho-Corasick automaton
over the words of all windows reads each document once. What it finds is given
back in places of the original text.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lifemart.llm.words import word_numbers
from lifemart.operators.staging import stage

WINDOW = 10
#: Windows that one automaton holds, about 200 bytes each. A larger benchmark is looked for in several turns.
MAX_WINDOWS = 200_000

_WORD_CHARACTERS = string.ascii_lowercase + string.digits
_FOLD = bytes(
    code if code > 127 or chr(code) in _WORD_CHARACTERS else ord(chr(code).lower()) if chr(code).isupper() else 32
    for code in range(256)
)
_FOUND = "n_words long, spans array<struct<first: long, last: long, start: long, end: long>>, items array<string>"


class _Numbers(dict):
    """Numbers of the words that occur in windows; all others are 0."""

    def __missing__(self, word: bytes) -> int:
        return 0


class WindowIndex:
    """Windows of benchmark items; the automaton over them is built where it is first used."""

    def __init__(self, windows: pa.Table) -> None:
        self.windows = windows

    @cached_property
    def built(self) -> tuple[_Numbers, ahocorasick.Automaton]:
        """The numbers of all words, and an automaton that gives the length and the items of each window."""
        numbers, automaton = _Numbers(), ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for item, words in zip(self.windows["item"].to_pylist(), self.windows["window"].to_pylist()):
            key = tuple(numbers.setdefault(word.encode(), len(numbers) + 1) for word in words)
            known = automaton.get(key, None)
            if known is None:
                automaton.add_word(key, (len(key), {item}))
            else:
                known[1].add(item)
        automaton.make_automaton()
        return numbers, automaton

    def find(self, text: bytes, hit: list[dict], items: list[str]) -> tuple[int, list[dict], list[str]]:
        """Number of words, hit stretches and items of ``text``, together with those found before."""
        numbers, automaton = self.built
        folded = text.translate(_FOLD)
        words = word_numbers(folded, numbers)
        edges, found = np.zeros(len(words) + 1, np.int64), set(items)
        for last, (length, owners) in automaton.iter(tuple(words.tolist())) if len(words) and numbers else ():
            edges[last + 1 - length] += 1
            edges[last + 1] -= 1
            found |= owners
        for span in hit:
            edges[span["first"]] += 1
            edges[span["last"] + 1] -= 1
        if not edges.any():
            return len(words), [], sorted(found - {None})
        turns = np.diff(np.concatenate([[False], np.cumsum(edges) > 0]).astype(np.int8))
        first, last = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1) - 1
        inside = np.diff(np.concatenate([[False], np.frombuffer(folded, np.uint8) != 32, [False]]).astype(np.int8))
        # Bytes up to a place that begin a character: its distance from the start in characters.
        characters = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
        start, end = characters[np.flatnonzero(inside == 1)[first]], characters[np.flatnonzero(inside == -1)[last]]
        spans = zip(first.tolist(), last.tolist(), start.tolist(), end.tolist())
        return len(words), [dict(zip(("first", "last", "start", "end"), span)) for span in spans], sorted(found - {None})


def item_windows(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """item and window (array of words) for every different window of every item."""
    lower = F.translate(text_col, string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lower, F.lit(r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"), F.lit(1))
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), words.alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - WINDOW + 1))
    return items.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, WINDOW))).alias("window")).distinct()


def find_items(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """``docs`` with n_words, spans and items, replacing earlier columns with these names.

    ``spans`` are the longest stretches of words inside windows: the numbers of their
    first and last word, and where they start and end in the text, in characters.
    ``items`` are the ids, as sorted strings, of the items that have a window in the
    text. Texts that are null or hold no word have neither, whichever side they are on.
    Equal rows are found each by itself; benchmark rows with one id are one item. Items
    without an id mark words but are not listed.
    """
    windows = stage(item_windows(benchmark, item_col, item_text_col))
    turns = max(1, math.ceil(windows.count() / MAX_WINDOWS))
    turn = F.pmod(F.xxhash64("item", "window"), F.lit(turns))
    others = [name for name in docs.columns if name not in ("n_words", "spans", "items")]
    found = T.StructType.fromDDL(_FOUND)
    nothing = [F.lit(None).cast(field.dataType).alias(field.name) for field in found]
    text = F.coalesce(text_col, F.lit("")).cast("binary").alias("text")
    marked = docs.select(F.struct(*others).alias("row"), text, *nothing)
    for number in range(turns):
        index = docs.sparkSession.sparkContext.broadcast(WindowIndex(windows.where(turn == number).toArrow()))
        marked = _find(marked if number == 0 else stage(marked), index)
    return marked.select("row.*", *found.names)


def _find(marked: DataFrame, index) -> DataFrame:
    """Add what the windows of one automaton find to what earlier ones have found."""
    names = marked.columns
    types = pa.list_(pa.struct([(name, pa.int64()) for name in ("first", "last", "start", "end")])), pa.list_(pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, texts, _, spans, items = batch.columns
            if not len(rows):
                continue
            before = zip(texts, spans.to_pylist(), items.to_pylist())
            sizes, spans, items = zip(*(index.value.find(text.as_py(), s or [], i or []) for text, s, i in before))
            columns = [rows, texts, pa.array(sizes, pa.int64()), *map(pa.array, (spans, items), types)]
            yield pa.RecordBatch.from_arrays(columns, names)

    return marked.mapInArrow(run, marked.schema)


def item_digests(found: DataFrame) -> DataFrame:
    """How much of every document lies inside a benchmark's windows, with a digest of the items."""
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["last"] - s["first"] + 1)
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
