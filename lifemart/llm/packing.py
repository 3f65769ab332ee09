"""Packing tokenised documents into training sequences of one length.

Documents are packed where they are read, in blocks of ``BLOCK_TOKENS``, so
neither texts nor ids are shuffled and a task's memory does not grow with the
table. In each block

1. documents longer than a sequence are cut into full sequences;
2. what is left of each goes, longest first, into the open sequence that it
   fills best. A segment tree indexed by remaining capacity finds it;
3. sequences that still lack more than ``SLACK`` tokens give up the emptiest
   among them to fill the others; the last one is cut at powers of two, which
   need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifemart.llm.byte_bpe import ByteTokenizer

BLOCK_TOKENS = 4_000_000
#: Padding that a sequence may keep, so that documents are not cut for a few tokens.
SLACK = 8


class Capacities:
    """Open sequences by remaining capacity: a segment tree over the capacities 0 to ``most``."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(most + 1)]

    def _change(self, capacity: int, by: int) -> None:
        node = capacity + self.leaves
        while node:
            self.counts[node] += by
            node >>= 1

    def add(self, capacity: int, sequence: int) -> None:
        self.open[capacity].append(sequence)
        self._change(capacity, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (capacity, sequence) of the smallest capacity of ``need`` or more."""
        node = need + self.leaves
        while not self.counts[node]:
            while node & 1:  # a right child: everything further right hangs under a higher node
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.counts[2 * node])
        capacity = node - self.leaves
        self._change(capacity, -1)
        return capacity, self.open[capacity].pop()


@dataclass
class Sequence:
    """Pieces (document, start, length) that share one training sequence."""

    pieces: list[tuple[int, int, int]] = field(default_factory=list)
    used: int = 0

    def add(self, piece: tuple[int, int, int]) -> None:
        self.pieces.append(piece)
        self.used += piece[2]

    def give(self, tokens: int) -> list[tuple[int, int, int]]:
        """Remove up to ``tokens`` tokens from the end."""
        given = []
        while tokens and self.pieces:
            doc, start, length = self.pieces.pop()
            size = min(length, tokens)
            if size < length:
                self.pieces.append((doc, start, length - size))
            given.append((doc, start + length - size, size))
            tokens -= size
            self.used -= size
        return given


def pack(lengths: list[int], window: int) -> list[Sequence]:
    """Put documents of ``lengths`` tokens into sequences of at most ``window`` tokens; empty ones get no piece."""
    packed, rest = [], []
    for doc, length in enumerate(lengths):
        full = length - length % window
        packed += [Sequence([(doc, start, window)], window) for start in range(0, full, window)]
        if length > full:
            rest.append((doc, full, length - full))
    first = len(packed)
    free = Capacities(window)
    for piece in sorted(rest, key=lambda piece: (-piece[2], piece[0])):
        found = free.take(piece[2])
        if found is None:
            packed.append(Sequence())
            found = window, len(packed) - 1
        capacity, at = found
        packed[at].add(piece)
        if capacity > piece[2]:
            free.add(capacity - piece[2], at)
    loose = sorted((s for s in packed[first:] if window - s.used > SLACK), key=lambda s: -s.used)
    kept = [s for s in packed if window - s.used <= SLACK]
    while len(loose) > 1:
        fullest, emptiest = loose[0], loose[-1]
        for piece in emptiest.give(window - fullest.used):
            fullest.add(piece)
        if fullest.used == window:
            kept.append(loose.pop(0))
        if not emptiest.used:
            loose.pop()
    for last in loose:
        while last.used:
            part = Sequence()
            for piece in last.give(1 << (last.used.bit_length() - 1)):
                part.add(piece)
            kept.append(part)
    return kept


_tokenizers: dict[str, ByteTokenizer] = {}


def pack_documents(
    docs: DataFrame, tokenizer_path: str, window: int, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pieces of documents with their place in a sequence.

    A document's tokens are the ids of its text without added special tokens,
    then ``end_id``; a null text counts as empty. Each row is one piece: the
    document's id, start and length in its tokens, the ids (``ids``, unsigned
    32-bit little-endian), doc_tokens, sequence_id and offset in that sequence.
    Sequences are to be padded to ``window``, or not at all if their length is a
    power of two. Repeated rows are packed one by one; other columns are not
    read. ``tokenizer_path`` is the same on every machine.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _tokenizers:
            _tokenizers[tokenizer_path] = ByteTokenizer(tokenizer_path)
        tokenizer = _tokenizers[tokenizer_path]
        sequence_id = TaskContext.get().partitionId() << 33
        names, tokens, held = [], [], 0

        def packed_rows() -> Iterator[pa.RecordBatch]:
            nonlocal sequence_id
            rows = []
            for sequence in pack(list(map(len, tokens)), window):
                offset = 0
                for doc, start, length in sequence.pieces:
                    ids = tokens[doc][start : start + length].tobytes()
                    rows.append((names[doc], start, length, ids, len(tokens[doc]), sequence_id, offset))
                    offset += length
                sequence_id += 1
            for at in range(0, len(rows), 2000):
                columns = zip(*rows[at : at + 2000])
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], fields)

        for batch in batches:
            kinds = [batch.schema[0].type, *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 3]
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(tokenizer.encode(text.as_py()), np.uint32(end_id)).astype("<u4", copy=False)
                names.append(name)
                tokens.append(ids)
                held += len(ids)
                if held >= BLOCK_TOKENS:
                    yield from packed_rows()
                    names, tokens, held = [], [], 0
        if names:
            yield from packed_rows()

    fields = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    pieces = rows.mapInArrow(
        run, f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
    return pieces.withColumnRenamed("id", id_col)


def piece_digests(pieces: DataFrame) -> DataFrame:
    """``pieces`` with a CRC-32 of each piece's ids in place of the ids."""
    return pieces.select(
        *(F.crc32("ids").alias("ids_crc32") if name == "ids" else F.col(name) for name in pieces.columns)
    )
