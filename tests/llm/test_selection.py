"""Quality rules, importance resampling and source mixing."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lifemart.llm import mixing, quality_classifier, quality_rules
from lifemart.llm.quality_rules import MEASURES, measure_text


def spoil(text, rng):
    """A made-up bad document: marks behind every word, one word said again and again, or shouting."""
    words = text.split()
    kind = rng.randrange(3)
    if kind == 0:
        return " ".join(word + rng.choice(["***", "%%%", "$$$"]) for word in words)
    if kind == 1:
        return " ".join(word for word in words[: len(words) // 4] for _ in range(4))
    return " ".join(word.upper() + "!!" for word in words)


@pytest.fixture()
def labelled(spark, prose):
    """Texts, which of them are bad, and labels for two thirds of them."""
    rng = random.Random(4)
    texts, bad = [], []
    for i in range(900):
        text = prose(rng.randint(12, 150))
        bad.append(i % 6 == 0)
        texts.append(spoil(text, rng) if bad[-1] else text)
    rows = [(i, int(not b), 0, "x") for i, b in enumerate(bad) if i % 3 < 2]
    rows += [(1, 1, 0, "x"), (2, None, None, "x"), (10**6, 0, 0, "x")]
    return texts, bad, spark.createDataFrame(rows, "doc_id long, quality int, toxic int, kept string")


def test_measures_of_a_text():
    text = "a b c d e f\n\n a b c d e \nx# y|\nx# y|\n\t\n".encode()
    words = dict(zip(MEASURES, measure_text(text)))
    assert words["n_words"] == 15 and words["word_chars"] == 19 and words["n_symbols"] == 4
    assert words["n_dup_lines"] == 1 and words["n_repeat_words"] == 10
    assert measure_text(b"") == measure_text(b" \n\n") == (0,) * len(MEASURES)
    assert dict(zip(MEASURES, measure_text("é　é !".encode())))["word_chars"] == 4


def test_repeated_words_equal_brute_force():
    rng = random.Random(8)
    for _ in range(300):
        words = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(0, 40))]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert quality_rules.repeated_words(words) == len(hit)


def test_rules_tell_unseen_bad_documents(documents, labelled):
    texts, bad, labels = labelled
    rows = quality_rules.judge(documents([*texts, None, "", "few words"]), labels).collect()
    assert len(rows) == len(texts) + 3
    unseen = [row for row in rows if row.doc_id % 3 == 2 and row.doc_id < len(texts)]
    assert np.mean([row.kept != bad[row.doc_id] for row in unseen]) > 0.98
    assert all(row.base_failed and not row.kept for row in rows if row.doc_id >= len(texts))


def test_rules_without_both_kinds_of_labels(documents, labelled, prose):
    labels = labelled[2]
    for some in (labels.limit(0), labels.where("quality = 1")):
        assert [row.kept for row in quality_rules.judge(documents([prose(50), "a"]), some).orderBy("doc_id").collect()] == [
            True,
            False,
        ]


def test_sample_keeps_unseen_good_documents(documents, labelled):
    texts, bad, labels = labelled
    table = documents([*texts, None, " "])
    rows = quality_classifier.sample_documents(table, labels).collect()
    kept = {row.doc_id for row in rows if row.kept}
    unseen = [i for i in range(len(texts)) if i % 3 == 2]
    assert np.mean([(i in kept) != bad[i] for i in unseen]) > 0.97
    assert not {len(texts), len(texts) + 1} & kept
    left = quality_classifier.keep_sampled(table, labels)
    assert left.columns == table.columns and {row.doc_id for row in left.collect()} == kept


def test_sample_without_labels_keeps_all_with_words(documents, labelled):
    rows = quality_classifier.sample_documents(documents(["a b", None, "c"]), labelled[2].limit(0)).collect()
    assert {row.doc_id for row in rows if row.kept} == {0, 2}


def test_kth_largest(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 7 > 0, F.floor(F.rand(3) * 500) / 3).alias("v")).cache()
    values = sorted((row.v for row in rows.collect() if row.v is not None), reverse=True)
    for k in (1, 2, 700, len(values)):
        assert quality_classifier.kth_largest(rows, "v", k, few=50) == values[k - 1]


def test_targets_stop_at_three_times_the_source():
    assert mixing.fill_targets([100, 100, 100], [1, 2, 3]) == pytest.approx([50, 100, 150])
    assert mixing.fill_targets([10, 500, 90], [1, 1, 1]) == pytest.approx([30, 300, 270])
    assert mixing.fill_targets([0, 10], [1, 1]) == pytest.approx([0, 10])


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000])
def test_permutation_and_its_inverse(size):
    places = mixing.permute(np.arange(size), size, 5)
    assert sorted(places) == list(range(size))
    assert (mixing.permute(places, size, 5, backwards=True) == np.arange(size)).all()


def test_shards_share_out_all_slots():
    slots = np.array([0, 7, 1000, 12345])
    own = [mixing.shard_counts(slots, 9, shard, 1) for shard in range(9)]
    assert (sum(count for _, count in own) == slots).all()
    assert all((own[i][0] + own[i][1] == own[i + 1][0]).all() for i in range(8))


def test_mix_meets_its_targets(documents, prose, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 64)
    monkeypatch.setattr(mixing, "SHARD_SLOTS", 50)
    monkeypatch.setattr(mixing, "CHUNK_DOCS", 10)
    rng = random.Random(6)
    rows = [(prose(rng.randint(0, 300)), source) for source in ["a", "b", "b", "b", "Z", None, "é"] for _ in range(30)]
    rows += [(None, "a"), ("", "only empty"), ("　 x y", "a")]
    mixed = mixing.mix_sources(documents(rows)).collect()
    assert len(mixed) == len(rows)
    words = {i: len([w for w in (text or "").encode().split() if w]) for i, (text, _) in enumerate(rows)}
    taken, targets = {}, {}
    for row in mixed:
        source = rows[row.doc_id][1]
        assert row["size"] == words[row.doc_id] and row.taken <= 3 * row["size"]
        assert all(0 <= s.start and s.start + s.length <= row["size"] for s in row.spans)
        taken[source] = taken.get(source, 0) + row.taken
        targets[source] = row.target
    assert all(taken[source] == pytest.approx(targets[source], abs=1) for source in taken)
    assert sum(targets.values()) == pytest.approx(sum(words.values()))
    again = mixing.mix_sources(documents(rows).repartition(7)).collect()
    assert sorted(again, key=lambda r: r.doc_id) == sorted(mixed, key=lambda r: r.doc_id)


def test_repeated_rows_stay_apart_in_a_mix(spark, prose):
    rows = [(1, ""), (1, ""), (1, " "), (None, None), (None, None), (2, prose(50)), (2, prose(50)), (3, "one two"), (3, "one two")]
    table = spark.createDataFrame([(*row, "web") for row in rows], "doc_id long, text string, source string")
    mixed = mixing.mix_sources(table).collect()
    assert sorted(row["size"] for row in mixed) == [0, 0, 0, 0, 0, 2, 2, 50, 50] and sum(row.taken for row in mixed) == 104


def test_mixed_texts_hold_the_words_taken(documents, prose):
    table = documents([(prose(700), source) for source in "abc" for _ in range(9)])
    taken = {row.doc_id: row.taken for row in mixing.mix_sources(table).collect() if row.taken}
    mixed = mixing.mix_documents(table)
    assert mixed.columns == table.columns
    assert {row.doc_id: len(row.text.split()) for row in mixed.collect()} == taken
    assert mixing.mixed_text("a  b\nc d", [(0, 3), (1, 3)]) == "a  b\nc d\n\nb\nc"


def test_empty_tables(documents, labelled):
    none = documents(["x"]).limit(0)
    assert mixing.mix_sources(none).count() == 0
    assert quality_rules.judge(none, labelled[2]).count() == 0
    assert quality_classifier.sample_documents(none, labelled[2]).count() == 0


def test_a_labelled_id_counts_once_however_many_rows_share_it(spark, documents, prose, monkeypatch):
    seen = []
    monkeypatch.setattr(quality_rules, "learn_rules", lambda rows, bad: seen.append(len(bad)) or [])
    monkeypatch.setattr(quality_classifier, "best_cut", lambda weights, good: seen.append(len(good)) or 0.0)
    table = documents([prose(200) for _ in range(60)]).withColumn("doc_id", F.col("doc_id") % 6)
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(6)], "doc_id long, quality int, toxic int")
    quality_rules.judge(table, labels)
    quality_classifier.fit_sampler(table, labels)
    assert seen[0] == 6 and 3 <= seen[1] <= 6


def test_counts_of_very_many_slots_are_drawn_at_random():
    slots = np.array([2 * 10**9, 2 * 10**9])
    counts = np.array([mixing.shard_counts(slots, 2, 0, seed)[1] for seed in range(300)])
    assert (counts.sum(axis=1) == 2 * 10**9).all()
    assert counts[:, 0].mean() == pytest.approx(10**9, abs=5000)
    assert counts[:, 0].std() == pytest.approx((2 * 10**9 / 8) ** 0.5, rel=0.2)
