"""Token counts of whole texts, looked up pre-token by pre-token.

A sentencepiece BPE model never merges across a space unless one of its
pieces has a space mark behind another character. For models without such
pieces the tokens of a text are those of its pre-tokens (a run of spaces and
the word behind it), so a count is a sum of table look-ups:

1. the lengths of the vocabulary's own whole words, which BPE made into
   pieces because they are frequent, are computed once and broadcast (at most
   one entry per piece);
2. what that table lacks is encoded once and kept in a cache of each Python
   worker, which is emptied when it reaches ``CACHE_CHARS``.

Texts stay where they are read: the plan has no shuffle.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE_MARK = "▁"
#: Characters that a worker's cache may hold, counting 60 for each entry's own cost.
CACHE_CHARS = 50_000_000

_PRE_TOKEN = re.compile(" +[^ ]*")


def pre_tokens(text: str) -> list[str]:
    """The pre-tokens of ``text``, each without the one space in front that the model adds or replaces.

    >>> pre_tokens("to be  or")
    ['to', 'be', ' or']
    """
    text = text.replace(SPACE_MARK, " ")
    if "  " not in text and text[:1] != " ":
        return text.split(" ")
    return [part[1:] for part in _PRE_TOKEN.findall(" " + text)]


class TokenCounter:
    """Counts tokens with the two-tier table; one per Python worker and model."""

    def __init__(self, model_path: str, frequent: dict[str, int]):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.frequent = frequent
        self.lengths = dict(frequent)
        self.held = 0

    def count(self, text: str) -> int:
        if not text:
            return 0
        parts = pre_tokens(text)
        missing = list(set(parts).difference(self.lengths))
        if missing:
            size = sum(map(len, missing)) + 60 * len(missing)
            if self.held + size > CACHE_CHARS:
                self.lengths, self.held = dict(self.frequent), 0
                missing = list(set(parts).difference(self.lengths))
            self.lengths.update(zip(missing, map(len, self.model.encode(missing, num_threads=1))))
            self.held += size
        return sum(map(self.lengths.__getitem__, parts))


class WholeTextCounter:
    """Counts tokens of models whose pieces reach across spaces, text by text."""

    def __init__(self, model_path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)

    def count(self, text: str) -> int:
        return len(self.model.encode(text)) if text else 0


def frequent_lengths(model_path: str) -> dict[str, int] | None:
    """Token counts of the vocabulary's whole words, or None if pieces reach across spaces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces):
        return None
    words = [piece[1:] for piece in pieces if piece[:1] == SPACE_MARK and SPACE_MARK not in piece[1:]]
    lengths = dict(zip(words, map(len, model.encode(words, num_threads=1))))
    # The empty pre-token is a space behind the last word; alone, the model would take it for an empty text.
    return lengths | {"": len(model.encode("a ")) - len(model.encode("a"))}


_counters: dict[str, TokenCounter | WholeTextCounter] = {}


def count_tokens(
    docs: DataFrame, model_path: str, limit: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    ``model_path`` is a sentencepiece model that leaves texts unnormalised, at
    the same path on every machine. No begin, end or other special tokens are
    added; their strings inside a text are ordinary text. A null text counts
    as empty (0 bytes, 0 tokens). Repeated rows are counted one by one, other
    columns are not read.
    """
    table = docs.sparkSession.sparkContext.broadcast(frequent_lengths(model_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counters.get(model_path)
        if counter is None:
            frequent = table.value
            counter = WholeTextCounter(model_path) if frequent is None else TokenCounter(model_path, frequent)
            _counters[model_path] = counter
        for batch in batches:
            texts = batch.column(1)
            tokens = pa.array((counter.count(text.as_py()) for text in texts), pa.int64())
            sizes = pc.cast(pc.binary_length(texts), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, tokens], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, which defaults to the environment's ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
