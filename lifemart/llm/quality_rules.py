"""Quality rules: word statistics of documents, judged by a learned decision list.

A few fixed limits reject documents without enough words or with much
repeated wording. For the rest, sequential covering learns a decision list
from labelled documents: it grows one conjunction of thresholds at a time on
two thirds of the labelled rows, prunes it on the last third, removes the rows
that the rule covers and goes on until a rule no longer pays. The list becomes
one Spark conditional expression, which anyone can read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifemart.llm.words import window_hashes, word_hashes
from lifemart.operators.staging import stage

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
#: Labelled documents that the rules are learned from, at most; chosen by a hash of their id.
MAX_LABELLED = 20_000

_SPACES = bytes([0x20, *range(0x09, 0x0E)])
_CONTINUATION = bytes(range(0x80, 0xC0))  # bytes of UTF-8 that begin no character
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_DIGITS = b"0123456789"
_MARKS = b"!?"

MEASURES = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_capitals",
    "n_digits",
    "n_marks",
]


def measure_text(data: bytes) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one UTF-8 text.

    word_chars are the code points in words; n_dup_lines counts lines that
    hold a word and equal an earlier line; n_repeat_words counts the words in
    five-word windows that occur twice or more. Capitals are ASCII letters.
    """
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    count = lambda kind: len(data) - len(data.translate(None, kind))
    return (
        len(words),
        len(data.translate(None, _SPACES + _CONTINUATION)),
        count(_SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(set(words)),
        count(_CAPITALS),
        count(_DIGITS),
        count(_MARKS),
    )


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a five-word window found at least twice in ``words``."""
    windows = window_hashes(word_hashes(words), WINDOW)
    if len(windows) < 2:
        return 0
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    twice = np.zeros(len(windows), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(twice)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``MEASURES`` per document; a null text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([measure_text(text.as_py()) for text in batch.column(1)], np.int64)
            rows = rows.reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows.T)], ["id", *MEASURES])

    texts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")
    )
    kind = texts.schema["id"].dataType.simpleString()
    out = texts.mapInArrow(run, f"id {kind}, " + ", ".join(f"{name} long" for name in MEASURES))
    return out.withColumnRenamed("id", id_col)


def rates() -> dict[str, Column]:
    """What the rules look at: the measures in proportion to a document's words or characters."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "words": F.col("n_words").cast("double"),
        "chars_per_word": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "marks_per_word": F.col("n_marks") / words,
        "repeated_share": F.col("n_repeat_words") / words,
        "distinct_share": F.col("n_distinct_words") / words,
        "capital_share": F.col("n_capitals") / chars,
        "digit_share": F.col("n_digits") / chars,
        "copied_lines": F.col("n_dup_lines").cast("double"),
    }


@dataclass(frozen=True)
class Condition:
    """``name >= limit`` or, if not ``above``, ``name < limit``."""

    name: str
    above: bool
    limit: float

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        return (rows[self.name] >= self.limit) == self.above

    def column(self, columns: dict[str, Column]) -> Column:
        value = columns[self.name]
        return value >= self.limit if self.above else value < self.limit


Rule = tuple[Condition, ...]


def covers(rule: Rule, rows: dict[str, np.ndarray]) -> np.ndarray:
    """Which of ``rows`` meet all conditions of ``rule``."""
    hit = np.ones(len(next(iter(rows.values()))), bool)
    for condition in rule:
        hit &= condition.holds(rows)
    return hit


def _grow(rows: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add the condition with the highest information gain until no good row is covered."""
    rule: list[Condition] = []
    hit = np.ones(len(bad), bool)
    while (hit & ~bad).any() and len(rule) < 5:
        p, n = (hit & bad).sum(), (hit & ~bad).sum()
        best, gain = None, 0.0
        for name, values in rows.items():
            kept, order = values[hit], np.argsort(values[hit], kind="stable")
            kept, is_bad = kept[order], bad[hit][order]
            cut = np.flatnonzero(np.diff(kept)) + 1  # the first row of each further value
            if not len(cut):
                continue
            below = np.concatenate([[0], np.cumsum(is_bad)])[cut]
            for above, bads, sizes in ((False, below, cut), (True, p - below, len(kept) - cut)):
                with np.errstate(divide="ignore", invalid="ignore"):
                    gains = np.where(bads > 0, bads * (np.log2(bads / sizes) - np.log2(p / (p + n))), 0)
                at = int(np.argmax(gains))
                if gains[at] > gain + 1e-9:
                    best, gain = Condition(name, above, float((kept[cut[at] - 1] + kept[cut[at]]) / 2)), gains[at]
        if best is None:
            break
        rule.append(best)
        hit &= best.holds(rows)
    return tuple(rule)


def _worth(rule: Rule, rows: dict[str, np.ndarray], bad: np.ndarray) -> float:
    """Bad less good rows that ``rule`` covers, as a share of all it covers; -1 if none."""
    hit = covers(rule, rows)
    return float((2 * bad[hit] - 1.0).mean()) if hit.any() else -1.0


def learn_rules(rows: dict[str, np.ndarray], bad: np.ndarray, least: float = 0.8, seed: int = 7) -> list[Rule]:
    """An ordered list of rules that tell the ``bad`` rows.

    Learning stops at the first rule whose ``_worth`` on the pruning rows is
    under ``least`` or that covers fewer than three bad rows in all. Without
    bad rows or without good ones the list is empty.
    """
    rules: list[Rule] = []
    if bad.all():
        return rules
    part = np.random.default_rng(seed).permutation(len(bad)) % 3
    left = np.ones(len(bad), bool)
    while (bad & left).any() and len(rules) < 30:
        take = lambda where: ({k: v[where] for k, v in rows.items()}, bad[where])
        rule = _grow(*take(left & (part < 2)))
        if not rule:
            break
        check = take(left & (part == 2))
        rule = max((rule[:size] for size in range(1, len(rule) + 1)), key=lambda r: (_worth(r, *check), -len(r)))
        hit = covers(rule, rows) & left
        if _worth(rule, *check) < least or (hit & bad).sum() < 3:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def verdict(rules: list[Rule], columns: dict[str, Column]) -> Column:
    """The decision list as one conditional expression: false at the first rule that holds, else true."""
    out = None
    for rule in rules:
        test = rule[0].column(columns)
        for condition in rule[1:]:
            test = test & condition.column(columns)
        out = F.when(test, False) if out is None else out.when(test, False)
    return F.lit(True) if out is None else out.otherwise(True)


def judge(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> DataFrame:
    """The measures of every document, whether the fixed limits reject it, and whether it is kept.

    ``labels`` gives some documents a ``label_col`` of 1 (good) or 0 (bad);
    null labels are left out, and so are documents without a label row. At most
    ``MAX_LABELLED`` of them, chosen by a hash of the id, go to the driver as
    rows of numbers. Without labels of both kinds only the fixed limits decide.
    Null texts have no words and are rejected; repeated rows are judged alike.
    """
    measured = stage(measure(docs, id_col, text_col))
    sample = (
        labels.where(F.col(label_col).isNotNull())
        .select(F.col(id_col), (F.col(label_col) == 0).alias("bad"))
        .distinct()
        .orderBy(F.xxhash64(id_col), "bad")
        .limit(MAX_LABELLED)
    )
    columns = rates()
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    # At most MAX_LABELLED rows: one for an id and a flag, however many documents share the id.
    known = (
        measured.where(~failed)
        .join(F.broadcast(sample), id_col)
        .groupBy(id_col, "bad")
        .agg(F.min(F.struct(*(value.alias(name) for name, value in columns.items()))).alias("rates"))
        .orderBy(id_col, "bad")
        .select("bad", "rates.*")
        .toPandas()
    )
    rows = {name: known[name].to_numpy(float) for name in columns}
    rules = learn_rules(rows, known["bad"].to_numpy(bool))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & verdict(rules, columns))
