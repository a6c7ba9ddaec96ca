"""Runs of words, fill-in-the-middle forms and ordered packing, each against a plain version."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from patrolgrid.llm import infilling, packing, repeats, tokens, windows
from tests.llm.test_operators import documents, prose


def plain_runs(words):
    """Every run of at least 12 words and two periods, by comparing the words at every lag."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            first = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            if i - first + p >= max(12, 2 * p):
                found.setdefault((first, i - first + p), p)
            i += i == first
    return sorted(((a, n, p) for (a, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(seed):
    """Made-up texts that repeat in awkward ways: nested, overlapping and nearly periodic."""
    rng = np.random.default_rng(seed)
    unit = rng.integers(0, 40, rng.integers(1, 220)).tolist()
    few = [0] * int(rng.integers(5, 60))
    golden = [[0], [0, 1]]
    while len(golden) < 14:
        golden.append(golden[-1] + golden[-2])
    m = int(rng.integers(10, 120))
    return [unit * int(rng.integers(2, 5)) + unit[:len(unit) // 3], rng.integers(0, 2, 300).tolist(),
            (few + [1, 2, 3] + few) * 3 + few, [0, 1] * m + [0] + [0, 1] * m, golden[-1], []]


@pytest.mark.parametrize("seed", range(12))
def test_all_runs_are_found(seed):
    texts = repetitive(seed)
    kept, sizes, runs = repeats._without_repeats(pa.array([" ".join(map(str, t)) for t in texts]), 12)
    for words, text, n, found in zip(texts, kept.to_pylist(), sizes.to_pylist(), runs.to_pylist()):
        expected = plain_runs(words)
        assert [tuple(r.values()) for r in found] == expected and n == len(words)
        again = {i for a, size, p in expected for i in range(a + p, a + size)}
        assert text == " ".join(str(w) for i, w in enumerate(words) if i not in again)


def test_drop_repeats_odd_rows(spark):
    texts = [None, "", " \n ", "one two", "la " * 200_000, prose(1)]
    docs = documents(spark, texts + texts[-1:]).selectExpr("doc_id", "text", "doc_id AS runs", "'x' AS source")
    rows = {r["doc_id"]: r for r in repeats.drop_repeats(docs).collect()}
    assert [rows[i]["text"] for i in range(7)] == ["", "", "", "one two", "la", *[" ".join(prose(1).split())] * 2]
    assert [tuple(r) for r in rows[4]["runs"]] == [(0, 200_000, 1)] and rows[0]["n_words"] == 0 and rows[0]["source"] == "x"
    assert repeats.drop_repeats(docs.limit(0)).count() == 0


def test_infilling_restores_every_text(spark):
    texts = [f"é😀 {prose(i, i)}\n" for i in range(300)] + [None, "", "a <P> b", "<S", "<" * 50, prose(1, 200_000)]
    docs = documents(spark, texts).selectExpr("doc_id", "text", "doc_id AS n", "'x' AS _draw0")
    made = infilling.infill(docs)
    rows = {r["doc_id"]: r for r in made.select("*", infilling.restore(made.output, made.form).alias("again")).collect()}
    forms = [rows[i]["form"] for i in range(300)]
    assert {i: r["again"] for i, r in rows.items()} == {i: t or "" for i, t in enumerate(texts)}
    assert 235 < 300 - forms.count("plain") < 295 and 25 < forms.count("spm") < 85
    assert [rows[i]["form"] for i in (300, 301, 302)] == ["plain"] * 3 and rows[300]["prefix_chars"] is None
    for i, r in rows.items():
        text, a, b = texts[i] or "", r["prefix_chars"], r["middle_chars"]
        assert r["n"] == len(text) and r["_draw0"] == "x"
        if r["form"] == "psm":
            assert r["output"] == f"<P>{text[:a]}<S>{text[a + b:]}<M>{text[a:a + b]}"
    assert infilling.infill(docs.limit(0)).count() == 0
    again = infilling.infill(docs.limit(5).union(docs.limit(5))).groupBy("output").count()
    assert {r["count"] for r in again.collect()} == {2}


@pytest.fixture(scope="module")
def library():
    """The ids of a text by the library alone, with the end of the document."""
    made = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    made.encode_special_tokens = True
    return lambda text: np.array([*made.encode(text, add_special_tokens=False).ids, 1], "<u4")


ODD_TEXTS = [None, "", "VALİLİĞİ, 2024", "a|b | c", "<|endoftext|>", "don't. stop, now", "x" * 9000, " ".join(["word"] * 9000)]


def test_divisions_are_cheapest():
    rng = np.random.default_rng(3)
    for _ in range(200):
        places = np.cumsum(rng.integers(1, 9, 30))
        cost = rng.choice([0, 8, 64], 30)
        best = {0: 0}
        for p, c in zip(places.tolist(), cost.tolist()):
            best[p] = c + windows.WINDOW_COST + min(b + int(windows.padding(np.array(p - i), 16))
                                                    for i, b in best.items() if p - i <= 16)
        ends = windows.divide(places, cost, 16)
        lengths = np.diff(ends, prepend=0)
        total = windows.padding(lengths, 16).sum() + cost[np.searchsorted(places, ends)].sum() + windows.WINDOW_COST * len(ends)
        assert total == best[int(places[-1])] and ends[-1] == places[-1] and lengths.max() <= 16


def test_ordered_packing_keeps_all_ids(spark, library):
    texts = [prose(i, 30 * i) for i in range(60)] + ODD_TEXTS
    docs = documents(spark, texts).selectExpr("doc_id", "text", "doc_id AS length")
    packed = windows.pack_in_order(docs).toPandas().sort_values(["sequence_id", "offset"])
    length = packed.groupby("sequence_id")["length"]
    assert (length.cumsum() - packed["length"] == packed["offset"]).all() and length.sum().max() <= 2048
    padded = windows.padding(length.sum().to_numpy()).sum()
    assert padded < 0.03 * packed["length"].sum()
    for doc, pieces in packed.sort_values("start").groupby("doc_id"):
        assert b"".join(pieces["ids"]) == library(texts[doc] or "").tobytes()
        assert (pieces["start"] == pieces["length"].cumsum() - pieces["length"]).all()
    assert windows.pack_in_order(docs.limit(0)).count() == 0
    assert windows.pack_in_order(docs.limit(3).union(docs.limit(3))).count() == 6


def test_fullest_packing_keeps_all_ids(spark, library):
    texts = [prose(i, 90 * i) for i in range(40)] + ODD_TEXTS
    docs = documents(spark, texts).selectExpr("doc_id", "text", "doc_id AS sequence_id")
    packed = packing.pack_documents(docs.union(docs)).toPandas()
    for doc, pieces in packed.groupby("doc_id"):
        ids = library(texts[doc] or "")
        own = [(k, s, len(part := ids[s:s + 4096]), zlib.crc32(part.tobytes()))
               for k, s in enumerate(range(0, len(ids), 4096))]
        assert sorted(pieces[["piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None)) == sorted(own * 2)
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_word_ids_equal_the_library(library):
    alphabet = np.array(list("abİI.,|ß'sé \nṫ Σ1²٣̇"))
    rng = np.random.default_rng(1)
    texts = ["".join(rng.choice(alphabet, 30)) for _ in range(3000)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids, ends = tokens.PieceEncoder(open(path).read(), False).encode(pa.array(texts))
    assert all(ids[a:b].tolist() == library(t)[:-1].tolist() for t, a, b in zip(texts, ends, ends[1:]))
