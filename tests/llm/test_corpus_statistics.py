"""Phrases, benchmark windows and filter interactions against brute force over small invented texts."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from lifemart.llm import benchmark_overlap, collocations, filter_audit


def phrases(rows, least, top):
    """Every column of the ranking, by counting all phrases of all pieces."""
    counts, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = [p for p, a in f.items() if len(p) > 1 and a >= least]
        inside = {p[i : i + k] for p in candidates for k in range(2, len(p)) for i in range(len(p) - k + 1) if f[p[i : i + k]] == f[p]}
        found = []
        for p in set(candidates) - inside:
            cuts = [(1000 * f[p] * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("group, prefix, chunk", [(100_000, 3_000, 2_000_000), (20, 2, 300)])
def test_phrases_equal_brute_force(spark, monkeypatch, group, prefix, chunk):
    for name, value in (("GROUP_SUFFIXES", group), ("PREFIX_SUFFIXES", prefix), ("CHUNK_WORDS", chunk)):
        monkeypatch.setattr(collocations, name, value)
    rng = random.Random(3)
    words = ["the", "The", "of", "é", "日本", "a\x1fb", "x", "licence", "under", "this", *(f"w{i}" for i in range(30))]
    make = lambda n: "".join(rng.choice(words) + rng.choice([" "] * 9 + ["  ", "\t", ". ", ",", "\n"]) for _ in range(n))
    rows = [(make(rng.randint(0, 60)), rng.choice(["en", "de", "und", None])) for _ in range(300)]
    rows += [("Released under the licence of x, the the the the the the", "en")] * 40 + [(None, "en"), ("", None), (make(20_000), "fr")]
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 AS n", "2 AS words", "3 AS a").repartition(4)
    found = sorted(map(tuple, collocations.rank_phrases(docs, least=8, top=150).collect()))
    assert found == phrases(rows, 8, 150)


def test_languages_whose_codes_are_words_of_each_other(spark):
    rows = [("so ist es gut, wenn es so ist", "de")] * 9 + [("cerca de casa, de todo", "es"), ("lejos de casa", "es")] * 8
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert sorted(map(tuple, collocations.rank_phrases(docs, least=8).collect())) == phrases(rows, 8, 2000)


def test_pairs_are_not_counted_again_as_suffixes(spark, monkeypatch):
    seen, count_phrases = [], collocations.count_phrases
    monkeypatch.setattr(collocations, "count_phrases", lambda suffixes, least: seen.append(suffixes) or count_phrases(suffixes, least))
    rows = [(f"green tea w{i} black tea, a cup of tea", "en") for i in range(9)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert sorted(map(tuple, collocations.rank_phrases(docs, least=8).collect())) == phrases(rows, 8, 2000)
    assert sorted(row.n for row in seen[0].collect()) == [9, 9]  # "a cup of tea" and "cup of tea"


def test_pairs_that_never_go_on_start_no_suffixes(spark, monkeypatch):
    seen, count_suffixes = [], collocations.count_suffixes
    monkeypatch.setattr(collocations, "count_suffixes", lambda *given: seen.append(count_suffixes(*given)) or seen[0])
    rows = [(f"green tea w{i} black tea, a cup of tea", "en") for i in range(9)]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    assert sorted(map(tuple, collocations.rank_phrases(docs, least=8).collect())) == phrases(rows, 8, 2000)
    assert sorted((len(row.words), row.n) for row in seen[0].collect()) == [(3, 9), (4, 9)]


def test_suffixes_with_rare_beginnings_go_in_the_first_shuffle(spark, monkeypatch):
    seen, count_suffixes = [], collocations.count_suffixes
    monkeypatch.setattr(collocations, "count_suffixes", lambda *given: seen.append(count_suffixes(*given)) or seen[0])
    rows = [("red fox. fox hunt, not a cup of tea", "en")] * 8 + [("red fox hunt", "en"), (None, None), ("", "en")]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    assert sorted(map(tuple, collocations.rank_phrases(docs, least=8).collect())) == phrases(rows, 8, 2000)
    assert sorted((len(row.words), row.n) for row in seen[0].collect()) == [(3, 8), (4, 8), (5, 8)]
    plan = seen[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[-1].count("Exchange hashpartitioning") == 1, plan


def test_phrases_of_an_empty_table(spark):
    assert collocations.rank_phrases(spark.createDataFrame([], "text string, lang string")).collect() == []


def hits(text, items):
    """Words of a text that lie in a window of an item, and these items."""
    split = lambda text: re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    words, hit, owners = split(text), set(), set()
    for item, question in items:
        wanted = split(question)
        width = min(10, len(wanted))
        windows = {tuple(wanted[i : i + width]) for i in range(len(wanted) - width + 1)} if wanted else set()
        for i in range(len(words) - width + 1):
            if tuple(words[i : i + width]) in windows:
                hit.update(range(i, i + width))
                owners.add(item)
    return len(words), sorted(hit), sorted(str(item) for item in owners if item is not None)


@pytest.mark.parametrize("max_windows", [200_000, 40])
def test_benchmark_hits_equal_brute_force(documents, spark, monkeypatch, prose, max_windows):
    monkeypatch.setattr(benchmark_overlap, "MAX_WINDOWS", max_windows)
    rng = random.Random(8)
    items = [(i, prose(rng.randint(8, 30))) for i in range(12)]
    items += [(12, items[0][1]), (13, "Größe, 42!"), (14, None), (15, " ?"), (None, "nameless item"), (16, "one two"), (16, "three four")]
    items += items[:2]
    texts = [None, "", "…", "größe\n42", "GRÖSSE 42", "Größe 421", "one two three", "three-four", "a nameless ITEM", prose(30_000)]
    for _ in range(60):
        question = rng.choice(items[:12])[1].split()
        begin = rng.randrange(len(question))
        part = "\n, ".join(question[begin : begin + rng.randint(5, 25)]).upper()
        texts.append(f"{prose(rng.randint(0, 20))} é {part} - {prose(rng.randint(0, 20))}")
    benchmark = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 AS window", "2 AS item")
    found = benchmark_overlap.find_items(documents(texts), benchmark).collect()
    assert len(found) == len(texts)
    for row in found:
        words, hit, owners = hits(texts[row.doc_id], items)
        assert (row.n_words, row["items"]) == (words, owners), texts[row.doc_id]
        assert [i for span in row.spans for i in range(span.first, span.last + 1)] == hit
        for span in row.spans:  # places in the original text
            assert len(hits(texts[row.doc_id][span.start : span.end], items)[1]) == span.last - span.first + 1
    digest = {row.doc_id: row for row in benchmark_overlap.item_digests(benchmark_overlap.find_items(documents(texts), benchmark)).collect()}
    assert digest[3].items_sha256 == hashlib.sha256(b"13").hexdigest() and digest[3].n_hit == 2 and digest[3].contaminated
    assert digest[0].items_sha256 == hashlib.sha256(b"").hexdigest() and not digest[0].contaminated


def test_no_benchmark_means_no_hits(documents, spark):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert [(row.n_words, row.spans) for row in benchmark_overlap.find_items(documents(["some text"]), nothing).collect()] == [(2, [])]


def interactions(rows, labels):
    """Counts for every part, order and step, one document at a time."""
    failures, labelled = [], defaultdict(set)
    for doc_id, quality, toxic in labels:
        labelled[doc_id] |= {name for name, value in (("good", quality), ("toxic", toxic)) if value == 1}
    for doc_id, text, part in rows:
        text, words = text or "", re.findall(r"[^ \t-\r]+", text or "")
        tests = [len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text)]
        tests.append(bool(re.search(r"[#$%&*|]", text)))
        tests.append(doc_id is not None and any(o[0] is not None and o[0] < doc_id and (o[1] or "") == text for o in rows))
        failures.append((part or "", {name for name, failed in zip("ABCDE", tests) if failed}, labelled[doc_id]))
    out = Counter()
    for part in {part for part, *_ in failures}:
        for order in map("".join, permutations("ABCDE")):
            for step, own in enumerate(order, 1):
                for _, fails, marks in (f for f in failures if f[0] == part):
                    first = next((name for name in order if name in fails), None)
                    key = (part, order, step)
                    out[*key, "kept"] += first is None or order.index(first) >= step
                    out[*key, "removed"] += first == own
                    out[*key, "redundant"] += own in fails and order.index(first) < step - 1
                    out[*key, "unique_fails"] += fails == {own}
                    out[*key, "good_lost"] += first == own and "good" in marks
                    out[*key, "toxic_lost"] += first == own and "toxic" in marks
                    out[part, own] += first == own
    return out


@pytest.mark.parametrize("shard_words", [2_000_000, 100])
def test_interactions_equal_brute_force(spark, monkeypatch, prose, shard_words):
    monkeypatch.setattr(filter_audit, "SHARD_WORDS", shard_words)
    rng = random.Random(4)
    bases = [None, "", " \n", prose(49), prose(50), prose(70) + " #1", prose(80).upper(), "ab cd " * 40, "Ab " * 60 + "$", prose(9000)]
    bases += [prose(60) for _ in range(8)]
    rows = [(i, rng.choice(bases), rng.choice(["web", "book", "", None])) for i in range(60)]
    rows += [(None, bases[4], "web"), (3, bases[3], "web"), (3, bases[3], "web")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 60, 2)] + [(4, 1, 1), (4, 0, 0), (None, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS id", "2 AS row", "3 AS part")
    labels_table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = filter_audit.audit_orders(filter_audit.failed_filters(docs.repartition(3)), labels_table).collect()
    expected = interactions(rows, labels[:-1])
    assert len(found) == 3 * 120 * 5
    for row in found:
        names = "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"
        assert [row[name] for name in names] == [expected[row.part, row.filter_order, row.step, name] for name in names]
        assert row.shapley == expected[row.part, row.filter_order[row.step - 1]]


def test_matrix_entries_are_word_counts(spark):
    docs = spark.createDataFrame([(1, b"a b a"), (2, b""), (3, b"c a")], "row int, text binary").coalesce(1)
    matrix, dictionary = filter_audit.term_matrix(docs)
    word = {row.term: row.word for row in dictionary.collect()}
    shard = matrix.first()
    rows = [slice(a, b) for a, b in zip(shard.offsets, shard.offsets[1:])]
    counts = {doc: {word[t]: n for t, n in zip(shard.terms[s], shard.counts[s])} for doc, s in zip(shard.rows, rows)}
    assert counts == {1: {"a": 2, "b": 1}, 2: {}, 3: {"c": 1, "a": 1}} and sorted(word) == [0, 1, 2]


def test_interactions_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.failed_filters(docs), labels).collect() == []
