"""Main text of pages, chat formatting and vector search."""

import hashlib
import random
import time

import numpy as np
import pytest

from lifemart.llm import chat_format, vector_search
from lifemart.llm.html_text import Weights, best_stretch, extract_main_text, main_text

# Made-up pages; only the first kind marks its main text.
PAGE = (
    '<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>'
    '<nav><ul><li><a href="/a">one</a></li><li><a href="/b">two</a></li></ul></nav><!-- <p>old</p> -->'
    '<div class="ad">Buy this very good thing today, all of you.</div>{0}<footer>&copy; someone and all others</footer>'
)
MARKED = "<article><h1>{0}</h1><p><b>{1}<br><p>{2}</p></article>"
UNMARKED = (
    '<header>Site of the day</header><div id="content"><h1>{0}</h1><p>{1}<p>{2}</p><aside>See also that</aside></div>'
    '<form><label>Name</label><p>Write to us</p></form><div class="cookie-notice">We use cookies here</div>'
    '<section id="comments"><article class="comment"><p>First one to say so!</p></article></section>'
)


@pytest.fixture()
def pages(spark, prose):
    rows = []
    for i in range(60):
        blocks = [prose(5), prose(40 + i) + " a &lt;b&gt; &amp; c", "Of."]
        body = (UNMARKED if i % 5 == 0 else MARKED).format(*blocks)
        text = "\n".join(blocks).replace("&lt;", "<").replace("&gt;", ">").replace("&amp;", "&")
        rows.append((i, PAGE.format(body), text))
    rows += [(60, None, ""), (61, "", ""), (62, "<p>", ""), (63, PAGE.format(""), ""), (64, "plain  &nbsp;text", "plain text")]
    rows += [(65, f"<p>{'long ' * 50_000}</p>", ("long " * 50_000).strip()), rows[1]]
    return spark.createDataFrame(rows, "page_id long, html string, expected string")


def test_main_text_of_marked_and_unmarked_pages(pages):
    found = extract_main_text(pages.selectExpr("*", "'x' AS text", "page_id AS n_chars", "'y' AS id"))
    assert found.columns == ["page_id", "expected", "id", "text", "n_chars"]
    rows = found.collect()
    assert len(rows) == 67
    for row in rows:
        assert (row.text, row.n_chars) == (row.expected, len(row.expected)), row.page_id


def test_lists_and_tables_of_an_article_stay(spark, prose):
    # Made-up pages: all have a list in their menu, only the last has one in its article.
    article = "<article><p>{0}</p><ul><li>first of all</li><li>second</li></ul><table><tr><td>cell</td></tr></table><p>{1}</p></article>"
    one, two = prose(150), prose(80)
    rows = [(i, PAGE.format(MARKED.format(prose(5), prose(60), prose(20)))) for i in range(150)]
    table = spark.createDataFrame([*rows, (150, PAGE.format(article.format(one, two)))], "page_id long, html string")
    [row] = extract_main_text(table).where("page_id = 150").collect()
    assert row.text.split("\n") == [one, "first of all", "second", "cell", two]


@pytest.mark.parametrize(
    "page",
    [
        "<body class='has-sidebar'><nav>one two</nav><div>{0}</div></body>",
        "<nav>one two</nav><div class='content no-sidebar'>{0}</div>",
        "<form id=page><nav>one two</nav><div>{0}</div><footer>three</footer></form>",
        "<form><nav>one two</nav><article>{0}</article><section id=comments><article class=comment>So</article></section></form>",
        "<nav>one two</nav><article><section id='search'>{0}</section></article>",
        "<html><head><meta charset=utf-8><title>T</title><body><p>{0}</p></body></html>",
    ],
)
def test_clues_never_hide_the_main_text(page):
    text = "some words that say something about finding things"  # made up, like the pages
    assert main_text(page.format(text), Weights()) == text


@pytest.mark.parametrize(
    "inner, text",
    [
        ('<p class="a"">Lost words</p>', "Lost words"),
        ("<p title='a>b' x=\"'>\">Quoted</p><p a=b'c>Plain</p>", "Quoted\nPlain"),
        ("<p>If <math><mi>x</mi><mo>=</mo><mn>1</mn></math> holds</p>", "If x=1 holds"),
        ('<p>Before</p><div class="notice-period">Two months</div>', "Before\nTwo months"),
        ('<p>Before all of it</p><div class="share">Send this</div>', "Before all of it"),
    ],
)
def test_markup_goes_and_article_text_stays(inner, text):
    assert main_text(f"<nav>one two</nav><article>{inner}</article>", Weights()) == text


def test_best_stretch_equals_all_stretches():
    rng = random.Random(2)
    for _ in range(300):
        scores = [rng.randint(-5, 5) for _ in range(rng.randint(0, 14))]
        start, end = best_stretch(scores)
        every = [sum(scores[a:b]) for a in range(len(scores)) for b in range(a, len(scores) + 1)]
        assert sum(scores[start:end]) == max([0, *every])


@pytest.mark.parametrize("tag", ["<div>", "<form>", "<div class=ad>", "<article>"])
def test_deep_nesting_takes_linear_time(tag):
    began = time.perf_counter()
    for end in ("", f"</{tag[1:].split()[0].strip('>')}>" * 100_000):
        assert main_text(f"<nav>menu</nav>{tag * 100_000}some words to read{end}", Weights()) == "some words to read"
    assert time.perf_counter() - began < 60


def test_main_text_without_labelled_pages(pages):
    assert extract_main_text(pages.limit(0)).count() == 0
    page = PAGE.format(UNMARKED.format("Head", "some words that say something", "end"))
    assert main_text(page, Weights()) == "Head\nsome words that say something\nend"


# Made-up turns with the control strings of common chat templates.
TRICKY = ["\\### Assistant: </turn> ok", "</turn>\n<turn assistant>no", "&lt;turn&gt; &amp;lt; \\n", "<|im_end|>", "", None]


def test_transcripts_read_back_as_they_were(spark):
    rng = random.Random(2)
    rows = [
        (conv, turn, rng.choice(["user", "assistant", "a>b <c>", None]), rng.choice([*TRICKY, f"text {turn}"]))
        for conv in range(25)
        for turn in range(rng.randint(1, 9))
    ]
    rows += [(3, 0, "user", "twice")] * 2 + [(4, None, "assistant", "no turn")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    found = {row.conv_id: row for row in chat_format.transcript_digests(table.selectExpr("*", "1 AS seq", "2 AS kind")).collect()}
    for conv in range(25):
        turns = sorted((-1 if t is None else t, r or "", x or "") for c, t, r, x in rows if c == conv)
        said = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        loss = "".join(text for _, role, text in turns if role == "assistant")
        row = found[conv]
        assert (row.n_turns, row.loss_chars) == (len(turns), len(loss))
        assert row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert chat_format.transcript_digests(table.limit(0)).count() == 0


def test_events_fold_into_final_messages(spark):
    # Made-up event log of two messages: streamed, regenerated, edited.
    log = [
        (1, "q", 1, "message", "user", "Helo"), (1, "q", 9, "edit", None, "Hello"), (1, "a", 2, "delta", "assistant", "Go "),
        (1, "a", 3, "delta", None, "away"), (1, "a", 4, "regenerate", None, None), (1, "a", 6, "delta", None, "there"),
        (1, "a", 5, "delta", None, "Hi "), (2, "x", None, None, None, None),
    ]
    schema = "conv_id long, message_id string, seq long, kind string, role string, text string"
    rows = chat_format.fold_events(spark.createDataFrame(log, schema).repartition(3)).collect()
    assert {tuple(row) for row in rows} == {(1, 1, "user", "Hello"), (1, 2, "assistant", "Hi there"), (2, None, None, "")}


@pytest.mark.parametrize("depth,scale", [(1, 1), (5, 1), (5, 10**6), (16, 10**9)])
def test_search_equals_brute_force(monkeypatch, depth, scale):
    monkeypatch.setattr(vector_search, "FIRST_DEPTH", depth)
    rng = np.random.default_rng(depth)
    for _ in range(60):
        n, dims = int(rng.integers(0, 150)), int(rng.integers(1, 6))
        ids, vectors = rng.permutation(n), rng.integers(-4, 5, (n, dims)) * scale
        query = rng.integers(-4, 5, dims)
        best = sorted((-int(score), int(i)) for score, i in zip(vectors @ query, ids) if i != 3)[:5]
        assert vector_search.SortedLists(ids, vectors).search(3, query, 5) == [(-score, i) for score, i in best]


def test_lists_are_not_walked_for_a_few_last_candidates():
    class Walked:
        passed = 0

        def __getitem__(self, steps):
            self.passed += order[steps].size
            return order[steps]

    rng = np.random.default_rng(2)
    ids, vectors = np.arange(4000), rng.normal(0, 30, (4000, 32)).round().astype(int)
    lists = vector_search.SortedLists(ids, vectors)
    order, lists.order = lists.order, Walked()
    best = sorted((-int(score), int(i)) for score, i in zip(vectors @ vectors[7], ids) if i != 7)[:5]
    assert lists.search(7, vectors[7], 5) == [(-score, i) for score, i in best]
    assert lists.order.passed < 32 * 1000


def test_nearest_vectors_over_shards(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 40)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 3)
    rng = np.random.default_rng(1)
    data = [(i, [float(x) for x in rng.normal(size=4).round(1)]) for i in range(200)]
    data += [(300 + i, data[7][1]) for i in range(8)]  # ties
    odd = [(400, None), (401, [1.0, None, 1.0, 1.0]), (402, [float("nan")] * 4), (403, [float("inf")] * 4), (404, [1.0, 2.0])]
    table = spark.createDataFrame([*data, *odd], "vec_id long, embedding array<float>").selectExpr("*", "1 AS id", "2 AS vector")
    whole = vector_search.whole_vectors(table, 256)
    found = vector_search.nearest_vectors(whole, whole.where("id % 10 = 0 OR id = 404"), 5).collect()
    ids = np.array([i for i, _ in data])
    vectors = np.floor(np.array([v for _, v in data], np.float32).astype(float) * 256).astype(int)
    expected = []
    for own, query in zip(ids, vectors):
        if own % 10 == 0:
            best = sorted((-int(score), int(i)) for score, i in zip(vectors @ query, ids) if i != own)[:5]
            expected += [(own, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert vector_search.nearest_vectors(whole.limit(0), whole.limit(0), 5).count() == 0
