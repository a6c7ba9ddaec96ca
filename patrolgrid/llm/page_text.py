"""Main text of web pages by classifying their text blocks.

A page is read as a flat list of blocks. Each block has its number of words, the share of them
in links, the same of the blocks around it, and two hints: whether it stands in an article, and
whether the page names it as something else. A decision tree trained on a small labelled table
tells main text from the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "aside", "article")

#: Labelled blocks, a page in each line, made up after common layouts. A block is its number of words and the
#: percentage of them in links, then ``+`` for main text or ``-`` for the rest. A section of blocks may start
#: with ``article``, ``aside`` or ``inset`` (aside in an article), which hold until the next such word or ``plain``.
LABELLED = """
aside 2/100- 1/100- 3/100- 9/0- article 8/0+ 60/0+ 45/5+ 80/0+ inset 12/20- 6/50- 1/100- aside 9/0-
aside 1/100- 1/100- 12/0- article 6/0+ 1/0+ 120/0+ 3/0+ 70/10+ aside 40/0- 25/0- 60/0- 5/20-
aside 45/0- 8/30- article 9/100+ 50/0+ 12/0+ 90/0+ 2/0+ aside 30/0- 80/0- plain 3/100- 2/100-
article 7/0+ 2/100- 3/100- 1/100- 4/100- 65/0+ 12/100+ 40/0+ 3/100- 3/100- 2/100-
article 150/0+ inset 1/100-
article 5/0+ inset 2/100- article 30/0+ inset 1/100- 2/100- 4/100- article 12/0+ inset 15/100- 40/0- 2/0-
article 5/0+ inset 20/0- article 35/0+ inset 6/0- article 55/30+ 10/100+ 30/0+ inset 100/0- 1/100- 3/0-
plain 1/100- 2/100- 1/100- 2/100- 6/0+ 45/0+ 70/5+ 30/0+ 3/0+ 55/0+ 3/100- 2/100- 4/50-
plain 3/100- 4/100- 2/100- 35/0+ 60/0+ 25/20+ 90/0+ 12/100- 40/0+ 2/100- 2/100-
plain 5/100- 1/0- 3/100- 2/100- 1/0- 4/100- 8/0+ 80/0+ 12/0+ 8/0+ 9/10+ 50/0+ aside 7/20-
plain 20/90- 25/80- 3/0- 18/100- 22/85- 2/0- 30/95-
plain 2/100- 3/60- 5/60- 4/100- 22/0+ 15/0+ 18/0+ 60/40+ 4/0+ 35/0+ aside 50/0- 70/0-
plain 7/0+ 40/0+ 5/0+ 25/0+
plain 1/100- 1/100- 2/100- 3/0+ 40/0+ 2/0+ 65/0+ 1/0+ 30/0+
plain 2/100- 1/100- 1/0+ 25/0+ 12/0+ 3/0+ 20/0+ 1/100- 3/100-
aside 2/100- 1/100- 3/100- article 2/0+ 30/0+ 4/100+ 10/0+ 1/0+ 15/0+ aside 5/100-
aside 1/100- 2/100- article 1/0+ 3/0+ 8/0+ 7/100+ 12/0+ 3/100+ 60/0+ 2/100+ aside 9/0-
aside 3/100- 2/100- article 3/100+ 15/0+ 6/60+ 5/0+ 20/100+ 8/0+ aside 2/100- 1/0-
aside 1/100- article 4/0+ 50/0+ 1/100- 2/100- 2/100- 1/100- 3/100- 45/0+ 2/100+ 3/0+
article 2/0+ 6/100- 8/100- 5/100- 7/100- 30/0+ 9/100+ 1/0+ 3/100+ 4/0+ 5/100+ 2/0+
article 3/100+ 3/0+ 40/0+ 1/100+ 2/0+ 6/100+ 70/0+ 12/100- 9/100- 15/100- 11/100- 20/0+
plain 90/0+
plain 4/0+
aside 4/100- 2/100- plain 9/0+ 65/0+ 14/0+ 30/45+ aside 30/0- 10/0- 3/100-
"""

SKIPPED = {"script", "style", "noscript", "template", "head", "title", "svg", "math", "iframe", "object", "select",
           "textarea", "button", "canvas", "audio", "video"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
          "u", "var", "wbr"}
#: Blocks that end where the next of their kind begins, if nothing ends them before.
UNCLOSED = {"p", "li", "dt", "dd", "tr", "td", "th"}
ASIDE_TAGS = {"nav", "aside", "footer", "form", "dialog", "menu"}
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "form"}
#: Words in a class or id that name something other than main text, and words that may stand beside them.
#: A name with any other word, such as ``social-history``, names a topic.
ASIDE_WORDS = (r"(?:ads?|advert\w*|banner|promo\w*|sponsor\w*|side-?bar|menu|nav\w*|breadcrumbs?|footer|cookies?|"
               r"notices?|consent|popup|modal|newsletter|subscribe|shar(?:e|ing)|social|related|comments?|disqus|"
               r"repl(?:y|ies)|respond|widgets?|login|masthead)")
BESIDE_WORDS = (r"(?:area|article|articles|bar|block|body|bottom|box|buttons?|container|content|entry|form|global|header|"
                r"icons?|inner|items?|left|links?|list|main|media|outer|page|posts?|primary|reader|right|section|site|"
                r"slot|text|top|user|wrap|wrapper|\d+)")
ASIDE_NAMES = re.compile(rf"(?<!\S)(?:{BESIDE_WORDS}[_-]+)*{ASIDE_WORDS}(?:[_-]+(?:{ASIDE_WORDS}|{BESIDE_WORDS}))*(?!\S)", re.I)


class _Blocks(HTMLParser):
    """Collects (text, share of words in links, aside, article) per block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, float, bool, bool]] = []
        self._open: list[tuple[str, bool, bool, bool, bool]] = []  # tag, skipped, aside, article, in link
        self._parts: list[str] = []
        self._linked = 0

    def _state(self) -> tuple[bool, bool, bool, bool]:
        return self._open[-1][1:] if self._open else (False, False, False, False)

    def flush(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            _, aside, article, _ = self._state()
            self.blocks.append((text, min(1.0, self._linked / len(text.split())), aside, article))
        self._parts, self._linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self._parts.append(" ")
        elif tag not in INLINE and tag not in SKIPPED:
            self.flush()
            self._end_unclosed(tag)
        if tag in VOID:
            return
        given = dict(attrs)
        names = f"{given.get('class') or ''} {given.get('id') or ''}"
        skipped, aside, article, link = self._state()
        hidden = "hidden" in given or "display:none" in (given.get("style") or "").replace(" ", "")
        other = (tag in ASIDE_TAGS or tag == "header" and not article or given.get("role") in ASIDE_ROLES
                 or tag not in {"html", "body", "article", "main"} and bool(ASIDE_NAMES.search(names)))
        self._open.append((tag, skipped or tag in SKIPPED or hidden, aside or other,
                           article or tag in {"article", "main"} or given.get("role") == "main", link or tag == "a"))

    def _end_unclosed(self, tag: str) -> None:
        """A block ends an open paragraph, and a list item or cell the one before it."""
        for i in range(len(self._open) - 1, -1, -1):
            if (inside := self._open[i][0]) not in INLINE:
                if inside == "p" or inside == tag and tag in UNCLOSED:
                    del self._open[i:]
                break

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag not in INLINE and tag not in SKIPPED:
            self.flush()
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i][0] == tag:
                del self._open[i:]
                break
            if tag in INLINE and self._open[i][0] not in INLINE:
                break

    def handle_data(self, data):
        skipped, _, _, link = self._state()
        if not skipped:
            self._parts.append(data)
            self._linked += len(data.split()) if link else 0


def features(blocks: list[tuple[int, float, bool, bool]]) -> list[tuple[float, ...]]:
    """``FEATURES`` of each block of a page, from its words, share in links, aside and article.

    What stands aside is no neighbour of what doesn't, so a menu says nothing about the title below it.
    """
    def near(i: int, aside: bool) -> tuple[float, float]:
        return (float(blocks[i][0]), blocks[i][1]) if 0 <= i < len(blocks) and blocks[i][2] == aside else (0.0, 0.0)

    return [(float(words), links, *near(i - 1, aside), *near(i + 1, aside), float(aside), float(article))
            for i, (words, links, aside, article) in enumerate(blocks)]


def labelled_blocks(pages: str = LABELLED) -> list[tuple[float, ...]]:
    """``FEATURES`` and label of every block of a table like ``LABELLED``."""
    rows = []
    for page in pages.strip().splitlines():
        section, blocks, labels = "plain", [], []
        for word in page.split():
            if word in ("plain", "article", "aside", "inset"):
                section = word
            else:
                words, links = word[:-1].split("/")
                blocks.append((int(words), int(links) / 100, section in ("aside", "inset"), section in ("article", "inset")))
                labels.append(float(word[-1] == "+"))
        rows += [(*row, label) for row, label in zip(features(blocks), labels)]
    return rows


def train_tree(spark: SparkSession, labelled: str = LABELLED):
    """The fitted tree as nested (feature, threshold, left, right) tuples with 0 or 1 as leaves."""
    table = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        spark.createDataFrame(labelled_blocks(labelled), [*FEATURES, "label"]))
    model = DecisionTreeClassifier(maxDepth=8, maxBins=128, seed=7).fit(table)

    def plain(node):
        if node.subtreeDepth() == 0:
            return int(node.prediction())
        split = node.split()
        return split.featureIndex(), split.threshold(), plain(node.leftChild()), plain(node.rightChild())

    return plain(model._call_java("rootNode"))


def main_text(html: str | None, tree) -> str:
    """The main text of a page: its blocks in order, joined by spaces."""
    page = _Blocks()
    page.feed(html or "")
    page.close()
    page.flush()
    rows = features([(len(text.split()), *rest) for text, *rest in page.blocks])
    kept = []
    for (text, *_), row in zip(page.blocks, rows):
        node = tree
        while isinstance(node, tuple):
            node = node[2] if row[node[0]] <= node[1] else node[3]
        if node:
            kept.append(text)
    return " ".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page. NULL or empty pages have empty
    texts, and an empty table has no rows. Pages of any length are read whole. Repeated rows repeat
    theirs, and other columns change nothing."""
    tree = train_tree(pages.sparkSession)
    kinds = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                texts = [main_text(html.as_py(), tree) for html in part.column(2)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{source_dir}/pages.parquet"))
