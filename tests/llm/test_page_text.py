"""Page text on small made-up pages of different layouts."""

import pytest

from patrolgrid.llm import page_text

TEXT = "Prose of the town goes on for a while, with nothing in it but words that say one thing or another."
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/about>About us</a></ul>"
PAGES = {
    "unnamed menu, no article": (f"{MENU}<h1>Old town</h1><p>{TEXT}</p><h2>Walls</h2><p>{TEXT}</p>", "Old town T Walls T"),
    "title below a menu": (f"<nav>{MENU}</nav><article><h1><a href=x>Hi</a></h1><p>x</p></article><footer>&copy; us</footer>", "Hi x"),
    "contents in an article": (f"<article><h1>Old town</h1>{MENU}<p>{TEXT}</p></article>", "Old town T"),
    "topic that sounds like a menu": (f"<article><div class='social-history'><p>{TEXT}</p></div></article>", "T"),
    "named parts of an article": (f"<article><p>{TEXT}</p><div class='share-buttons'><a>Share</a></div><p class=ad>Buy<p>{TEXT}"
                                  f"<section id=user-comments><p>{TEXT}</p></section></article>", "T T"),
    "script inside a word": ("<article><p>One wo<script>run('<p>')</script>rd &amp; more</p></article>", "One word & more"),
    "no markup": (TEXT, "T"),
    "long page": (f"<article>{f'<p>{TEXT}' * 20_000}</article>", " ".join("T" * 20_000)),
}


@pytest.fixture(scope="module")
def tree(spark):
    return page_text.train_tree(spark)


@pytest.mark.parametrize("layout", PAGES)
def test_layouts(tree, layout):
    html, expected = PAGES[layout]
    assert page_text.main_text(html, tree).replace(TEXT, "T") == expected


def test_tree_looks_at_words_and_links(tree):
    def used(node):
        return {page_text.FEATURES[node[0]]} | used(node[2]) | used(node[3]) if isinstance(node, tuple) else set()

    assert {"words", "links", "links_before", "links_after"} <= used(tree)


def test_odd_tables(spark):
    pages = spark.createDataFrame([(1, "u", f"<p>{TEXT}", "x"), (1, "u", f"<p>{TEXT}", "x"), (None, None, None, None)],
                                  "page_id int, url string, html string, text string")
    rows = page_text.extract_text(pages)
    assert sorted((r["page_id"] or 0, r["text"], r["n_chars"]) for r in rows.collect()) == [
        (0, "", 0), (1, TEXT, len(TEXT)), (1, TEXT, len(TEXT))]
    assert page_text.extract_text(pages.limit(0)).count() == 0
