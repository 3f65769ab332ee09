"""Near-duplicate classes and repeated passages against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lifemart.llm import mixing, near_duplicates, repeated_passages
from lifemart.operators.components import connected_components
from lifemart.llm.dart_minhash import signatures
from lifemart.llm.run_length_index import RunLengthIndex


def windows(text):
    words = (text or "").encode().split()
    width = min(5, max(1, len(words)))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def classes(texts):
    """The smallest member of each text's class, by comparing all pairs."""
    sets, root = [windows(text) for text in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return root


def edited(text, edits, rng):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture()
def family(prose):
    """Texts with exact copies, chains of near copies, short texts and texts without words."""
    rng = random.Random(5)
    texts = [None, "", " \n", "one two", "one  two", "one two three", prose(20_000)]
    for _ in range(5):
        chain = [prose(120)]
        for _ in range(12):
            chain.append(edited(rng.choice(chain), rng.randint(0, 4), rng))
        texts += chain
    return [*texts, *[prose(60) for _ in range(20)], *[texts[8]] * 6]


@pytest.mark.parametrize("cell_size", [5_000_000, 12_000])
def test_classes_equal_all_pairs(documents, family, monkeypatch, cell_size):
    monkeypatch.setattr(near_duplicates, "CELL_SIZE", cell_size)
    found = near_duplicates.near_duplicate_classes(documents(family)).collect()
    assert {row.doc_id: row.class_id for row in found} == dict(enumerate(classes(family)))
    assert len(found) == len(family) and all(row.kept == (row.doc_id == row.class_id) for row in found)


def test_texts_without_a_large_class_meet_once_in_small_groups(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CELL_SIZE", 20_000)
    cells = spark.range(150).selectExpr("id", "1000L AS size", "7L AS cell", "int(id % 8) AS part", "8 AS parts")
    found = spark.createDataFrame([(i, 0) for i in range(30)], "node long, root long")
    groups = {}
    for row in near_duplicates.outsiders(cells, found).collect():
        groups.setdefault(row.part, []).append((row.id, row.asks))
    assert max(map(len, groups.values())) < 75
    met = Counter()
    for group in groups.values():
        alike = all(asks for _, asks in group)
        met.update(tuple(sorted((a, b))) for (a, x), (b, y) in combinations(group, 2) if alike or x != y)
    assert set(met) >= {(a, b) for a, b in combinations(range(150), 2) if b >= 30}
    assert set(met.values()) == {1}


def test_one_document_of_each_class_stays(documents, family):
    table = documents(family)
    left = near_duplicates.drop_near_duplicates(table)
    assert left.columns == table.columns
    assert sorted(row.doc_id for row in left.collect()) == sorted(set(classes(family)))


def test_one_row_of_repeated_rows_stays_whole(spark, prose):
    one, two, three, four = (prose(90) for _ in range(4))
    rows = [(1, one), (1, one), (1, one), (2, two), (2, three), (3, three + " end"), (None, four), (None, four), (None, prose(70))]
    table = spark.createDataFrame([(*row, len(row[1])) for row in rows], "doc_id long, text string, n_chars long").repartition(3)
    classed = near_duplicates.near_duplicate_classes(table).collect()
    assert len(classed) == len(rows) and sum(row.kept for row in classed) == 5
    left = near_duplicates.drop_near_duplicates(table)
    expected = sorted([one, two, three, four, rows[-1][1]])
    assert sorted(row.text for row in left.collect()) == expected
    assert sorted(row.text for row in repeated_passages.drop_repeats(left).collect()) == expected


def test_signatures_agree_as_often_as_weighted_sets_are_similar():
    rng = np.random.default_rng(2)
    agree, expected = [], []
    for _ in range(60):
        elements = rng.integers(0, 2**63, 400).astype(np.uint64)
        a, b = rng.random(400) * 6, rng.random(400) * 6
        b[:300] = a[:300]
        signed = signatures(np.tile(elements, 2), np.concatenate([a, b]), np.repeat([0, 1], 400), 2, 64)
        agree.append((signed[0] == signed[1]).mean())
        expected.append(np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert np.mean(agree) == pytest.approx(np.mean(expected), abs=0.03)


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(i, 500) for i in range(501, 560)]
    roots = connected_components(spark.createDataFrame([*path, *star, (7, 7)], "a long, b long"))
    expected = {i: 100 for i in range(100, 161)} | {i: 500 for i in range(500, 560)}
    assert {row.node: row.root for row in roots.collect()} == expected


def test_match_lengths_equal_brute_force():
    rng = random.Random(1)
    for _ in range(150):
        strings = [bytes(rng.choices(b"ab\0"[: rng.randint(1, 3)], k=rng.randint(0, 12))) for _ in range(rng.randint(1, 5))]
        index = RunLengthIndex(strings)
        lengths, places = index.match_lengths(), [(i, p) for i, s in enumerate(strings) for p in range(len(s))]
        for i, p in places:
            common = lambda j, q: next(
                (n for n, (x, y) in enumerate(zip(strings[i][p:], strings[j][q:])) if x != y),
                min(len(strings[i]) - p, len(strings[j]) - q),
            )
            best = max((common(j, q) for j, q in places if (i, p) != (j, q)), default=0)
            assert lengths[index.starts[i] + p] == best


def unrepeated(texts, length=200):
    """(removed bytes, spans, what is left) of each text, by counting all stretches."""
    data = [(text or "").encode() for text in texts]
    times = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if times[d[i : i + length]] > 1:
                gone[i : i + length] = True
        spans = int((gone & ~np.concatenate([[False], gone[:-1]])).sum())
        out.append((int(gone.sum()), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return out


@pytest.mark.parametrize("many", [2048, 2])
def test_repeats_equal_brute_force(documents, prose, monkeypatch, many):
    monkeypatch.setattr(repeated_passages, "MANY", many)
    monkeypatch.setattr(repeated_passages, "_PART", 3000)
    passage, rng = prose(60), random.Random(9)
    texts = [None, "", "short", "é" * 300, "ab" * 500, passage[:200], passage, prose(3000) + passage + prose(900)]
    texts += [f"{prose(rng.randint(0, 40))} {passage[rng.randint(0, 90):]} {prose(30)}" for _ in range(12)]
    texts += [edited(texts[-1], 2, rng) for _ in range(4)] + [texts[-1]] * 2
    expected = [(i, *row) for i, row in enumerate(unrepeated(texts))]
    removed = lambda row: sum(span.end - span.start for span in row.spans)
    found = repeated_passages.remove_repeats(documents(texts)).collect()
    assert sorted((r.doc_id, removed(r), len(r.spans), bytes(r.kept)) for r in found) == expected
    left = repeated_passages.drop_repeats(documents(texts))
    assert left.columns == documents(texts).columns
    assert {r.doc_id: r.text for r in left.collect()} == {i: kept.decode("utf-8", "ignore") for i, *_, kept in expected}


def test_words_said_over_and_over_make_few_runs(documents, prose):
    chants = ["so it is. " * 300, "so it is. " * 200 + prose(40), prose(40) + "so it is. " * 400 + prose(40)]
    for chant in chants:
        runs = repeated_passages.find_runs(chant.encode())
        assert len(runs) < 30
        # Together they still hold every stretch once.
        ends = runs[:, 0] + runs[:, 1] * runs[:, 2]
        assert [0, *ends] == [*runs[:, 0], len(chant.encode()) - repeated_passages.LENGTH + 1]
    texts = [*chants, "so it is. " * 21, prose(50)]
    found = repeated_passages.remove_repeats(documents(texts)).collect()
    assert [bytes(r.kept) for r in sorted(found, key=lambda r: r.doc_id)] == [kept for *_, kept in unrepeated(texts)]


def test_texts_whose_short_hashes_are_equal_stay(documents):
    # Made-up licence lines; the numbers of each pair give the same 32-bit hash.
    line = (
        " is free to copy, to change and to give away, for any use and in any form, as long as this line stays where it"
        " stands and names those who wrote the text, the year, and the place in which i"
    )
    texts = [f"{n:08}{line}" for n in (4663, 100872, 14415, 119024, 19453, 194744)]
    found = repeated_passages.drop_repeats(documents(texts)).collect()
    assert sorted(row.text for row in found) == sorted(texts)


def test_documents_without_an_id_are_cut_and_mixed(spark, prose):
    passage, texts = prose(60), [prose(50) for _ in range(6)]
    rows = [(None if i < 4 else i, f"{text} {passage}", "web") for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("n_chars", F.length("text").cast("long"))
    left = repeated_passages.drop_repeats(table)
    expected = sorted(kept.decode().strip() for *_, kept in unrepeated([text for _, text, _ in rows]))
    assert sorted(row.text.strip() for row in left.collect()) == expected
    mixed = mixing.mix_documents(left).collect()
    assert sorted(row.text for row in mixed) == expected


def test_empty_tables(documents):
    none = documents(["x"]).limit(0)
    assert near_duplicates.near_duplicate_classes(none).count() == 0
    assert repeated_passages.repeat_digests(none).count() == 0
