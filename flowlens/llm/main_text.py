"""Main text of web pages from flat text blocks and a decision tree.

A page is cut into text blocks at its block-level tags. Each block is described by its
words, the share of them inside links, the same of the blocks before and after it, and
what surrounds it. A decision tree learned from a small labelled table tells main text
from menus, adverts and the like.
"""

from __future__ import annotations

import functools
import html as entities
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.tables import read_table

# Markup that holds no running text. Only the elements in ``_RAW`` run to the end of the page
# if they are never closed, and they cannot close themselves.
_HIDDEN = re.compile(
    r"<(?:(!--)|(script|style|noscript|template|title|textarea|select|button|svg|iframe|object)(?=[\s/>]))", re.IGNORECASE
)
_RAW = frozenset(("!--", "script", "style", "textarea", "title"))
# Only after an equals sign does a quote open a value; others are ordinary characters.
_TAG = re.compile(
    r"""<(/?)([a-zA-Z][\w:-]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>|<[!?][^>]*>"""
)

# Tags inside running text; every other tag ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
# Tags that hold blocks, with what they say about them.
CONTAINERS = frozenset("article aside body center details dialog div dl fieldset figure footer form header li main menu nav ol section table td ul".split())
MAIN_TAGS = frozenset(("article", "main"))
SIDE_TAGS = frozenset("aside dialog footer header menu nav".split())
# Names in a class, id or role that mark a side block: one of these words, alone or with words
# that only say what kind of part it is. Names such as no-sidebar, has-comments or entry-header
# describe the layout or the text itself.
_SIDE_WORD = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|masthead|menu|modal|"
    r"nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related|repl(?:y|ies)|respond|share|sharing|sidebar|"
    r"social|sponsor\w*|subscribe|toolbar)"
)
_SIDE_NAMES = re.compile(
    rf"(?<!\S)(?:site[_-]+)?{_SIDE_WORD}(?:[_-]+(?:{_SIDE_WORD}|area|bar|box|buttons?|form|items?|links?|list|slot|unit|\d+))*(?!\S)"
    # Comments and adverts may say whose or where they are, as in reader-comments.
    r"|(?<!\S)(?!(?:allows?|has|hides?|no|shows?|with|without)[_-])(?:[a-z0-9]+[_-]+)+(?:ads?|advert\w*|comments?)(?!\S)",
    re.IGNORECASE,
)
# What often surrounds a whole page: a side block only while it holds less than half of all
# words, and never for an article inside it.
_WRAPPER_NAME = re.compile(r"(?<!\S)widget(?!\S)", re.IGNORECASE)
# Tags whose names say nothing: they hold the text of the page, whatever else it has.
_TEXT_HOLDERS = MAIN_TAGS | {"body"}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

FEATURES = (
    "words", "link_share", "words_before", "link_share_before", "words_after", "link_share_after", "in_side", "in_main",
)

# Labelled blocks: the features in their order, then whether the block is main text.
LABELLED_BLOCKS = """
 1 1.0   0 0.0   1 1.0  1 0  0   first entry of a menu
 1 1.0   1 1.0   1 1.0  1 0  0   entry of a menu
 2 1.0   1 1.0  12 0.0  1 0  0   last entry of a menu, an advert follows
12 0.0   1 1.0   9 0.0  1 0  0   advert before the headline
 5 0.0   2 1.0  40 0.0  1 0  0   short advert
30 0.1  60 0.0  25 0.0  1 0  0   long advert between paragraphs
14 0.0  80 0.0   0 0.0  1 0  0   footer after the last paragraph
 9 0.5  20 0.0   0 0.0  1 0  0   footer with links
45 0.0  70 0.0  38 0.0  1 0  0   reader comment
38 0.0  45 0.0  10 0.0  1 0  0   reader comment
 8 0.0   0 0.0  60 0.0  1 0  0   notice on top of the page
10 0.0   1 1.0  70 0.0  1 0  0   advert before the first paragraph
60 0.0  50 0.0  80 0.0  1 0  0   long advert between long paragraphs
55 0.0  60 0.0  65 0.0  1 0  0   one of many long reader comments
65 0.0  55 0.0   0 0.0  1 0  0   last reader comment
 1 1.0   1 1.0  90 0.0  1 0  0   end of a menu, a paragraph follows
70 0.1   0 0.0  55 0.0  1 0  0   long notice on top of the page
20 0.3   9 0.0   3 0.0  1 0  0   form
 9 0.0  12 0.0  40 0.0  0 1  1   headline in an article
 1 0.0  12 0.0   1 0.0  0 1  1   headline of one word
40 0.0   9 0.0  80 0.0  0 1  1   first paragraph
80 0.0  40 0.0   2 0.0  0 1  1   paragraph
 2 0.0  80 0.0  90 0.0  0 1  1   very short paragraph
90 0.1   2 0.0  14 0.0  0 1  1   last paragraph, a footer follows
60 0.4  30 0.0  50 0.0  0 1  1   paragraph with many links
25 0.0   4 0.0   6 0.0  0 1  1   paragraph between short ones
 6 0.0  25 0.0   3 0.0  0 1  1   short line of a dialogue
 3 0.0   6 0.0  10 0.0  0 1  1   shorter line, an advert follows
30 0.0   1 1.0   0 0.0  0 1  1   only paragraph
 6 1.0  50 0.0  60 0.0  0 1  1   linked line between paragraphs
 3 1.0   3 1.0   3 1.0  0 1  0   list of links in an article
 4 1.0  70 0.0   4 1.0  0 1  0   first of a list of links
60 0.0   9 0.0  75 0.0  0 0  1   paragraph of a page without an article tag
75 0.1  60 0.0  50 0.0  0 0  1   paragraph
50 0.0  75 0.1   5 0.0  0 0  1   last paragraph
25 0.0  40 0.0  45 0.0  0 0  1   shorter paragraph
 5 0.0  50 0.0  60 0.0  0 0  1   subheading between paragraphs
 8 0.0   2 1.0  60 0.0  0 0  1   headline after a menu
50 0.0  30 0.0   5 0.0  0 0  1   last paragraph after a shorter one
90 0.0  20 0.0   0 0.0  0 0  1   long last paragraph
40 0.0   0 0.0   0 0.0  0 0  1   only paragraph
60 0.0  50 0.0   3 1.0  0 0  1   last paragraph, a list of links follows
70 0.0  40 0.0   4 1.0  0 1  1   the same in an article
12 0.0   0 0.0  10 0.0  0 0  1   first of a few short paragraphs
10 0.0  12 0.0   9 0.0  0 0  1   short paragraph between others
 9 0.0  10 0.0   0 0.0  0 0  1   last of a few short paragraphs
15 0.0   0 0.0  14 0.0  0 0  1   first of a few short paragraphs
14 0.0  15 0.0  11 0.0  0 0  1   short paragraph between others
11 0.0  14 0.0   0 0.0  0 0  1   last of a few short paragraphs
 7 0.0   9 0.0   0 0.0  0 0  1   last of a few short paragraphs
 6 0.0   8 0.0   0 0.0  0 0  1   last of a few short paragraphs
 7 0.0  70 0.0   3 0.0  0 0  0   line below the text
 6 0.0  90 0.0   4 0.0  0 0  0   line below a long text
 5 0.0  95 0.0   0 0.0  0 0  0   last line below a long text
 3 0.0   7 0.0   0 0.0  0 0  0   last line of the page
 2 1.0   1 1.0   2 1.0  0 0  0   menu without a tag of its own
 1 1.0   2 1.0   9 0.0  0 0  0   end of such a menu
 4 1.0  60 0.0   5 1.0  0 0  0   links below the text
 4 0.0   1 1.0   2 1.0  0 0  0   label within a menu
30 0.8   3 1.0  10 0.9  0 0  0   block of links
"""


@dataclass
class Block:
    """A text block; the pieces inside links are counted apart."""

    text: str
    words: int
    link_words: int
    in_side: bool
    in_main: bool


@functools.cache
def _end_of(name: str) -> re.Pattern[str]:
    return re.compile("--!?>" if name == "!--" else rf"</{name}(?=[\s/>])[^>]*>", re.IGNORECASE)


def without_hidden(page: str) -> str:
    """The page without comments and elements that hold no running text."""
    parts, at, never_closed = [], 0, set()
    found = _HIDDEN.search(page)
    while found:
        name = (found.group(1) or found.group(2)).lower()
        end = None
        if name not in _RAW:
            tag = _TAG.match(page, found.start())
            if tag and tag.group(3).endswith("/"):
                end = tag.end()
        if end is None and name not in never_closed:
            # The dashes that open a comment can also close it, as in <!-->.
            closing = _end_of(name).search(page, found.start() + 2 if name == "!--" else found.end())
            if closing:
                end = closing.end()
            elif name in _RAW:
                end = len(page)
            else:
                never_closed.add(name)
        if end is None:
            found = _HIDDEN.search(page, found.end())
            continue
        parts += [page[at : found.start()], " "]
        at = end
        found = _HIDDEN.search(page, end)
    return "".join([*parts, page[at:]])


def text_blocks(page: str) -> list[Block]:
    """Text blocks of a page in order, with references decoded and white space folded."""
    page = without_hidden(page)
    blocks: list[Block] = []
    # Name, inside a side block, inside main text, and the wrappers around.
    open_tags: list[tuple[str, bool, bool, tuple[int, ...]]] = []
    wrapped_words: list[int] = []
    wrappers_of: list[tuple[int, ...]] = []
    parts: list[str] = []
    link_words, in_link, at = 0, False, 0

    def end_block() -> None:
        nonlocal link_words, parts
        words = "".join(parts).split()
        if words:
            _, side, main, wrappers = open_tags[-1] if open_tags else ("", False, False, ())
            blocks.append(Block(" ".join(words), len(words), min(link_words, len(words)), side, main))
            wrappers_of.append(wrappers)
            for wrapper in wrappers:
                wrapped_words[wrapper] += len(words)
        parts, link_words = [], 0

    def add(raw: str) -> None:
        nonlocal link_words
        if raw:
            text = entities.unescape(raw)
            parts.append(text)
            link_words += len(text.split()) if in_link else 0

    for tag in _TAG.finditer(page):
        add(page[at : tag.start()])
        at = tag.end()
        closing, name, attributes = tag.group(1), (tag.group(2) or "").lower(), tag.group(3)
        if not name:
            continue
        if name == "br":
            parts.append(" ")
        if name == "a":
            in_link = not closing
        if name in INLINE:
            continue
        end_block()
        in_link = False
        if name not in CONTAINERS:
            continue
        if closing:
            if any(own == name for own, *_ in open_tags):
                while open_tags.pop()[0] != name:
                    pass
        elif not attributes.endswith("/"):
            _, side, main, wrappers = open_tags[-1] if open_tags else ("", False, False, ())
            names = " ".join(filter(None, (part for found in _NAMES.findall(attributes) for part in found)))
            if name in MAIN_TAGS:
                wrappers = ()
            # The header of an article holds its headline.
            elif name not in _TEXT_HOLDERS and not (main and name == "header"):
                side = side or name in SIDE_TAGS or bool(_SIDE_NAMES.search(names))
                if name == "form" or _WRAPPER_NAME.search(names):
                    wrappers = (*wrappers, len(wrapped_words))
                    wrapped_words.append(0)
            open_tags.append((name, side, main or name in MAIN_TAGS, wrappers))
    add(page[at:])
    end_block()
    half = sum(block.words for block in blocks) / 2
    for block, wrappers in zip(blocks, wrappers_of):
        block.in_side = block.in_side or any(wrapped_words[wrapper] < half for wrapper in wrappers)
    return blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """One row per block with the values named in ``FEATURES``."""
    own = np.array([(b.words, b.link_words / b.words) for b in blocks], float).reshape(-1, 2)
    none = np.zeros((1, 2))
    around = np.array([(b.in_side, b.in_main) for b in blocks], float).reshape(-1, 2)
    return np.hstack([own, np.vstack([none, own])[:-1], np.vstack([own, none])[1:], around])


@dataclass
class Split:
    """A node of the tree: a threshold on a feature, or a verdict."""

    main: bool
    feature: int = -1
    threshold: float = 0.0
    low: Split | None = None
    high: Split | None = None

    def classify(self, rows: np.ndarray) -> np.ndarray:
        if self.feature < 0:
            return np.full(len(rows), self.main)
        low = rows[:, self.feature] <= self.threshold
        found = np.empty(len(rows), bool)
        found[low], found[~low] = self.low.classify(rows[low]), self.high.classify(rows[~low])
        return found


def grow_tree(rows: np.ndarray, main: np.ndarray) -> Split:
    """Split by the threshold of lowest Gini impurity until the rows of a node agree."""
    leaf = Split(bool(main.mean() >= 0.5))
    if main.all() or not main.any():
        return leaf
    best = None
    for feature in reversed(range(rows.shape[1])):
        values = np.unique(rows[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= threshold
            impurity = sum(part.sum() * (1 - part.mean()) for part in (main[low], main[~low]))
            if best is None or impurity < best[0] - 1e-9:
                best = (impurity, feature, threshold, low)
    if best is None:
        return leaf
    _, leaf.feature, leaf.threshold, low = best
    leaf.low, leaf.high = grow_tree(rows[low], main[low]), grow_tree(rows[~low], main[~low])
    return leaf


@functools.lru_cache(maxsize=4)
def train_tree(table: str = LABELLED_BLOCKS) -> Split:
    """The tree that a labelled table gives."""
    width = len(FEATURES) + 1
    rows = np.array([line.split()[:width] for line in table.strip().splitlines()], float)
    return grow_tree(rows[:, :-1], rows[:, -1] == 1)


def main_text_of(page: str | None, tree: Split) -> str:
    """Main text of one page, a line per block; empty if it has none."""
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    return "\n".join(block.text for block, main in zip(blocks, tree.classify(block_features(blocks))) if main)


def extract_main_text(page: Column | str, table: str = LABELLED_BLOCKS) -> Column:
    """Main text of an HTML column; empty where the page is missing or has none.

    Each row is read by itself, so repeated pages give the same text and an empty table no rows.
    """

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tree = train_tree(table)
        for batch in batches:
            yield pa.array([main_text_of(value.as_py(), tree) for value in batch], pa.string())

    return extract(page)


def main_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page with its length."""
    pages = read_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", extract_main_text("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
