"""Token counts and packing against the tokenizer libraries."""

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from lifemart.llm import packing
from lifemart.llm.byte_bpe import ByteTokenizer
from lifemart.llm.token_counts import TokenCounter, count_tokens, frequent_lengths, tokenizer_file

PIECES, BYTES = "piece_bpe_32k.model", "byte_bpe_50k.json"
ODD = [
    None, "", " ", "  two  spaces ", "a▁b ▁", "line\nbreak\r\n\ttab", "<s>x</s> <unk> <|endoftext|>", "日本語 текст 👍🏽",
    "x" * 5000, " " * 3000 + "end", "\x00\x01", "I'LL we'll", "½ ﬁ   　.",
]


def test_counts_equal_the_library(documents, prose):
    texts = [*ODD, prose(30_000), *[prose(40)] * 3]
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(PIECES))
    expected = []
    for i, text in enumerate(texts):
        tokens = len(model.encode(text or ""))
        expected.append((i, len((text or "").encode()), tokens, tokens > 4096))
    assert sorted(count_tokens(documents(texts), tokenizer_file(PIECES), 4096).collect()) == expected


def test_counts_survive_a_full_cache(monkeypatch, prose):
    monkeypatch.setattr("lifemart.llm.token_counts.CACHE_CHARS", 500)
    path = tokenizer_file(PIECES)
    counter, model = TokenCounter(path, frequent_lengths(path)), sentencepiece.SentencePieceProcessor(model_file=path)
    for text in [prose(50) for _ in range(20)]:
        assert counter.count(text) == len(model.encode(text))


def test_ids_equal_the_library(prose):
    own, library = ByteTokenizer(tokenizer_file(BYTES)), Tokenizer.from_file(tokenizer_file(BYTES))
    for text in [*filter(None, ODD), prose(500), "'s 't"]:
        assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("window", [1, 7, 16, 2048])
def test_every_token_is_packed_once(window):
    rng = random.Random(window)
    lengths = [rng.choice([0, 1, window, rng.randint(0, 3 * window), window // 2]) for _ in range(300)]
    seen = [np.zeros(length, int) for length in lengths]
    for sequence in packing.pack(lengths, window):
        assert 0 < sequence.used <= window
        assert sequence.used == window or window - sequence.used <= packing.SLACK or not sequence.used & (sequence.used - 1)
        for doc, start, length in sequence.pieces:
            seen[doc][start : start + length] += 1
    assert all((times == 1).all() for times in seen)


def test_capacities_give_the_tightest_fit():
    rng, free, open_ = random.Random(3), packing.Capacities(20), []
    for i in range(3000):
        if rng.random() < 0.5:
            free.add(size := rng.randint(0, 20), i)
            open_.append(size)
        else:
            need = rng.randint(1, 20)
            best = min((size for size in open_ if size >= need), default=None)
            found = free.take(need)
            assert (found and found[0]) == best
            if found:
                open_.remove(best)


def test_pieces_hold_the_documents_ids(documents, prose, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_TOKENS", 3000)
    texts = [None, "", prose(5000), *[prose(n) for n in (1, 40, 300, 700)], "<|endoftext|>"]
    library = Tokenizer.from_file(tokenizer_file(BYTES))
    table = packing.pack_documents(documents(texts), tokenizer_file(BYTES), 512, end_id=1)
    pieces = sorted(packing.piece_digests(table).collect(), key=lambda p: (p.doc_id, p.start))
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own, at = [p for p in pieces if p.doc_id == i], 0
        for piece in own:
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            assert piece.ids_crc32 == zlib.crc32(ids[at : at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    ends = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == ends.get(piece.sequence_id, 0)
        ends[piece.sequence_id] = piece.offset + piece.length
    assert max(ends.values()) <= 512


def test_empty_tables(documents):
    none = documents(["x"]).limit(0)
    assert count_tokens(none, tokenizer_file(PIECES), 4096).count() == 0
    assert packing.pack_documents(none, tokenizer_file(BYTES), 2048, 1).count() == 0
    assert os.path.exists(tokenizer_file(PIECES, os.environ["TOKENIZER_DIR"]))
