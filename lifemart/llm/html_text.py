"""Main text of web pages by maximum-scoring subsequence.

A page is a row of words and tags. Words score above zero, tags below; one
linear scan finds the contiguous stretch with the highest sum, which is where
the page talks most and links least. Menus, forms, adverts and the like are
left out wherever they stand: they neither score nor appear in the text.

The scores, and which class names mean boilerplate, are learned from labelled
pages: those whose authors marked the main text with an ``article`` or
``main`` element.
"""

from __future__ import annotations

import heapq
import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled pages to learn from, at most; chosen by a hash of their id.
MAX_LABELLED = 2000

MAIN = {"article", "main"}
#: Elements whose content is never text to read.
SILENT = "script style noscript template iframe svg audio video title select button textarea"
#: Elements, roles and words in class names or ids that mean boilerplate on pages of any site.
BOILERPLATE = set(
    "<nav> <aside> <footer> <header> <form> nav menu navbar navigation breadcrumb breadcrumbs pagination aside sidebar complementary footer contentinfo header"
    " banner masthead form search login signup newsletter subscribe ad ads advert adverts advertisement sponsor sponsored"
    " promo cookie cookies consent gdpr notice notices alert popup modal overlay comment comments reply replies disqus"
    " share sharing social related recommended widget toolbar".split()
)
#: Elements that do not end a block of text.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr br"
    " math mrow mi mn mo ms mtext mspace msup msub msubsup mfrac msqrt mroot mover munder munderover semantics".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that open containers; others, such as paragraphs, are often left unclosed and say nothing about their place.
CONTAINER = set(
    "html body div section article main aside nav header footer form fieldset ul ol dl table figure blockquote details"
    " dialog center".split()
)

_NAME = r"[a-zA-Z][^\s/>]*"
# Only a quote behind an equals sign begins a value; elsewhere it is a stray character.
_REST = r"(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<silent>{SILENT.replace(' ', '|')})(?=[\s/>]){_REST}>.*?(?:</(?P=silent)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<name>{_NAME})(?P<rest>{_REST})(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
_CLUES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Class names such as has-sidebar say what stands elsewhere on the page.
_LAYOUT = re.compile(r"(?<![\w-])(?:no|has|with|without)[-_][\w-]*")
_WORDS = re.compile(r"[a-z]+")


@dataclass
class Container:
    """An element around others; containers are numbered in page order, and ``end`` is the last one inside.

    ``clues`` are the words of its classes and roles, ``classes`` these as a whole and
    its name as a tag (``<nav>``), so that a class called table says nothing about
    tables; ``anchors`` are the words of its id.
    """

    name: str
    parent: int
    end: int
    clues: frozenset[str] = frozenset()
    classes: frozenset[str] = frozenset()
    anchors: frozenset[str] = frozenset()
    words: int = 0


@dataclass
class Run:
    """A stretch of text or, if ``text`` is None, one tag called ``name``, in the container numbered ``place``."""

    text: str | None
    name: str
    place: int


def read_page(page: str) -> tuple[list[Container], list[Run]]:
    """The containers of ``page``, the page itself first, and its text runs and tags in order."""
    containers, runs = [Container("", 0, 0)], []
    stack, still_open = [("", 0)], Counter()
    at = 0

    def add(text: str | None, name: str = "") -> None:
        place = stack[-1][1]
        runs.append(Run(text, name, place))
        if text is not None:
            containers[place].words += len(text.split())

    for found in _MARKUP.finditer(page):
        if found.start() > at:
            add(page[at : found.start()])
        at = found.end()
        name = (found["name"] or "").lower()
        if not name:
            continue
        if found["end"]:
            add(None, name)
            while still_open[name]:
                closed = stack.pop()[0]
                still_open[closed] -= 1
                if closed == name:
                    break
            continue
        if name in ("html", "body"):  # the page itself, whatever its class says
            stack.append((name, stack[-1][1]))
            still_open[name] += 1
        elif name in CONTAINER:
            words: dict[bool, set[str]] = {True: set(), False: set()}
            classes = {f"<{name}>"}
            for kind, *values in _CLUES.findall(found["rest"]):
                value = _LAYOUT.sub(" ", "".join(values).lower())
                words[kind.lower() == "id"].update(_WORDS.findall(value))
                if kind.lower() != "id":
                    classes.update(value.split())
            own = len(containers)
            clues = frozenset(words[False] | {f"<{name}>"})
            containers.append(Container(name, stack[-1][1], own, clues, frozenset(classes), frozenset(words[True])))
            stack.append((name, own))
            still_open[name] += 1
        add(None, name)
    if at < len(page):
        add(page[at:])
    # From the inside out, each container adds to the one around it.
    for own in reversed(containers[1:]):
        around = containers[own.parent]
        around.words += own.words
        around.end = max(around.end, own.end)
    return containers, runs


def find_places(containers: list[Container], boilerplate: frozenset[str]) -> tuple[list[int | None], list[bool]]:
    """For each container the marked main text that it lies in, if any, and whether it is boilerplate or lies in it.

    A clue counts only where it does not hide the main text. Inside a marked text,
    ids are names of its sections, a header belongs to the text, a class counts as a
    whole (``notice-period`` is no notice) and says nothing about a container with most
    of the words. Elsewhere a container stays if all marked texts lie in such ones and
    it has more words than stand openly, or if next to nothing is left without it.
    """
    n = len(containers)
    main, clued = [None] * n, [False] * n
    for i, own in enumerate(containers[1:], 1):
        around = main[own.parent]
        if around is not None:
            named = own.classes & boilerplate - {"header", "<header>"}
            hint = any(clue.startswith("<") for clue in named) or named and 2 * own.words <= containers[around].words
        else:
            hint = (own.clues | own.anchors) & boilerplate
        clued[i] = bool(hint)
        main[i] = i if own.name in MAIN and not hint else around
    # Which container with a clue hides each one, which ones that leaves inside, and where marked texts are.
    cover, inside = [None] * n, [[] for _ in range(n)]
    holds, mains = [main[i] == i for i in range(n)], [0] * n
    outer, is_open = [], False
    for i, own in enumerate(containers):
        above = cover[own.parent] if i else None
        cover[i] = i if clued[i] else above
        if clued[i]:
            (outer if above is None else inside[above]).append(i)
        elif main[i] == i:
            is_open |= above is None
            if above is not None:
                mains[above] += 1
    for i in range(n - 1, 0, -1):
        holds[containers[i].parent] |= holds[i]
    rank = lambda i: (not holds[i], -containers[i].words, i)
    total = containers[0].words
    bare = total - sum(containers[i].words for i in outer)
    largest = [rank(i) for i in outer]
    heapq.heapify(largest)
    while largest and not is_open:
        i = largest[0][-1]
        words = containers[i].words
        if not (holds[i] and words > bare or words > 2 * (total - words) and words > 10 * bare):
            break
        heapq.heappop(largest)
        clued[i], is_open = False, mains[i] > 0
        bare += words - sum(containers[j].words for j in inside[i])
        for j in inside[i]:
            heapq.heappush(largest, rank(j))
    hidden = [False] * n
    for i, own in enumerate(containers):
        hidden[i] = clued[i] or hidden[own.parent]
    return [None if hidden[i] else main[i] for i in range(n)], hidden


@dataclass(frozen=True)
class Weights:
    """Score of a word, scores of tags by name, and the clues of boilerplate."""

    word: float = 1.0
    tags: tuple[tuple[str, float], ...] = ()
    other_tag: float = -1.0
    boilerplate: frozenset[str] = frozenset(BOILERPLATE)


def count_labelled(page: str) -> Counter:
    """Words, tags and words under each clue, inside and outside the marked main text; nothing if none is marked.

    Words in several containers with one clue count for each.
    """
    counts: Counter = Counter()
    containers, runs = read_page(page)
    main, _ = find_places(containers, frozenset(BOILERPLATE))
    words = {True: [0] * len(containers), False: [0] * len(containers)}
    for run in runs:
        marked = main[run.place] is not None
        if run.text is None:
            counts["tag", run.name, marked] += 1
        else:
            words[marked][run.place] += len(run.text.split())
    for marked, own in words.items():
        for i in range(len(containers) - 1, 0, -1):
            own[containers[i].parent] += own[i]
            for clue in containers[i].clues | containers[i].anchors if own[i] else ():
                if clue not in MAIN and not clue.startswith("<"):  # lists and tables stand in menus and in texts
                    counts["clue", clue, marked] += own[i]
        if own[0]:
            counts["word", "", marked] = own[0]
    return counts if any(key[2] for key in counts) else Counter()


def learn_weights(counts: dict[tuple[str, str, bool], int]) -> Weights:
    """Log-odds of words and tags inside against outside the marked texts; the defaults if there are no counts."""
    inside = sum(n for (kind, _, marked), n in counts.items() if marked and kind != "clue")
    outside = sum(n for (kind, _, marked), n in counts.items() if not marked and kind != "clue")
    if not inside or not outside:
        return Weights()

    def odds(kind: str, name: str) -> float:
        return math.log((counts.get((kind, name, True), 0) + 1) / (inside + 2)) - math.log(
            (counts.get((kind, name, False), 0) + 1) / (outside + 2)
        )

    tags = {name for kind, name, _ in counts if kind == "tag"}
    clues = {name for kind, name, _ in counts if kind == "clue"}
    never = {c for c in clues if counts.get(("clue", c, False), 0) > 20 * (1 + counts.get(("clue", c, True), 0))}
    return Weights(
        word=max(0.1, odds("word", "")),
        tags=tuple((name, min(-0.05, odds("tag", name))) for name in sorted(tags)),
        boilerplate=frozenset(BOILERPLATE | never),
    )


def best_stretch(scores: Iterable[float]) -> tuple[int, int]:
    """Start and end of the contiguous stretch with the highest sum; an empty one if no sum is above zero."""
    best, total, start, span = 0.0, 0.0, 0, (0, 0)
    for i, score in enumerate(scores):
        total += score
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, span = total, (start, i + 1)
    return span


def main_text(page: str, weights: Weights) -> str:
    """The blocks of the best-scoring stretch of ``page``, one per line."""
    containers, runs = read_page(page)
    main, hidden = find_places(containers, weights.boilerplate)
    runs = [run for run in runs if not hidden[run.place]]
    tags = dict(weights.tags)
    score = lambda run: tags.get(run.name, weights.other_tag) if run.text is None else weights.word * len(run.text.split())
    span = best_stretch(map(score, runs))
    if span[0] == span[1]:
        return ""
    # The stretch grows to the edges of the innermost container around it, or of the marked text that this lies in, so
    # that short first and last lines stay.
    places = [run.place for run in runs[slice(*span)] if run.text is not None and run.text.strip()]
    around = min(places)
    last = max(places)
    while containers[around].end < last:
        around = containers[around].parent
    around = around if main[around] is None else main[around]
    if around:
        inside = [i for i, run in enumerate(runs) if around <= run.place <= containers[around].end]
        span = min(inside[0], span[0]), max(inside[-1] + 1, span[1])
    blocks = [""]
    for run in runs[slice(*span)]:
        if run.text is not None:
            blocks[-1] += html.unescape(run.text)
        elif run.name == "br":
            blocks[-1] += " "
        elif run.name not in INLINE:
            blocks.append("")
    return "\n".join(text for block in blocks if (text := " ".join(block.split())))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page's whole HTML, and ``n_chars``, its code points.

    Character references are decoded, white space inside a block becomes one
    space and blocks are joined by one line feed. Pages without text, and null
    pages, get an empty string; repeated rows get equal texts. All other columns
    but earlier ones called text or n_chars are kept.
    """
    sample = pages.select(F.col(id_col).alias("sample_id")).distinct().orderBy(F.xxhash64("sample_id")).limit(MAX_LABELLED)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for page in batch.column(0):
                total.update(count_labelled(page.as_py() or ""))
        rows = [(*key, n) for key, n in total.items()]
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), ["kind", "name", "marked", "n"])

    # At most MAX_LABELLED ids.
    both = pages.select(F.col(id_col).alias("page"), F.col(html_col).alias("html"))
    labelled = both.join(F.broadcast(sample), F.col("page") == F.col("sample_id"), "left_semi").select("html")
    counted = labelled.mapInArrow(count, "kind string, name string, marked boolean, n long")
    # One row per tag or class name on the sampled pages.
    known = counted.groupBy("kind", "name", "marked").agg(F.sum("n")).collect()
    weights = learn_weights({tuple(row[:3]): row[3] for row in known})

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((main_text(page.as_py() or "", weights) for page in batch.column(0)), pa.string())
            kept = [batch.column(i) for i in range(1, batch.num_columns)]
            yield pa.RecordBatch.from_arrays([*kept, texts, pc.cast(pc.utf8_length(texts), pa.int64())], names)

    others = [name for name in pages.columns if name not in (html_col, "text", "n_chars")]
    names = [*others, "text", "n_chars"]
    rows = pages.select(html_col, *others)
    schema = rows.select(*others).schema.add("text", "string").add("n_chars", "long")
    return rows.mapInArrow(extract, schema)
