"""Near-duplicate classes against a comparison of all pairs of small made-up texts."""

import re

import numpy as np

from patrolgrid.llm import near_duplicates


def prose(seed: int, n: int) -> list[str]:
    return [f"w{i}" for i in np.random.default_rng(seed).integers(0, 5000, n)]


def shingles(text: str) -> set:
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def classes_by_all_pairs(texts: list[str]) -> list[int]:
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if len(a & b) >= 0.8 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_equals_comparison_of_all_pairs(spark):
    texts = []
    for i in range(60):
        words = prose(i, 60 + 5 * i)
        edited = list(words)
        for at in range(i % 7):  # up to six words changed, so that pairs lie on both sides of the limit
            edited[(at * 37 + i) % len(words)] = f"new{at}"
        texts += [" ".join(words), " ".join(edited)]
    for i in range(20):  # copies that end in one sentence repeated a hundred times
        words = prose(1000 + i, 200)
        texts += [" ".join(words), " ".join(words + prose(2000 + i, 6) * 100)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert [found[i] for i in range(len(texts))] == classes_by_all_pairs(texts)
    assert all(found[i] == i - i % 2 for i in range(120, 160))
