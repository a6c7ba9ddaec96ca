"""Periodic runs of words, such as a phrase or table row said again and again, and texts without them.

A run is a stretch of words that repeats with some period and cannot be made longer. All runs are
found, for every period:

- Short periods by comparing all words with those a fixed lag further on.
- Longer ones by minimizers. Windows of ``scale`` words, as hashes, are compared with their neighbours,
  and the least of each neighbourhood is marked. Which windows are marked depends on nearby words only,
  so inside a run a mark returns after one period. Pairs of equal marks at a fitting distance are
  extended in both directions as far as words agree. Scales double, each for periods of two to four
  times its own size, which is short enough for a run of two periods to hold a pair.

Texts are worked on some megabytes at a time, all in one row, with a word between them that occurs once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolgrid.llm.tokens import text_groups

#: Runs of fewer words don't count.
LEAST_WORDS = 12
#: Windows of the finest scale. Periods below twice as much are found by lag.
FINEST = 16
_MIX, _BASE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1342543DE82EF95)


def lag_runs(words: np.ndarray, lag: int, least: int) -> np.ndarray:
    """Start, length and ``lag`` of each longest stretch in which words ``lag`` apart are equal."""
    same = np.flatnonzero(words[:-lag] == words[lag:])
    if not len(same):
        return np.empty((0, 3), np.int64)
    last = np.append(np.flatnonzero(np.diff(same) != 1), len(same) - 1)
    first = np.append(0, last[:-1] + 1)
    length = same[last] - same[first] + 1 + lag
    long = length >= max(least, 2 * lag)
    return np.stack([same[first[long]], length[long], np.full(long.sum(), lag)], 1)


class Hashes:
    """Hashes of any stretch of words: equal stretches have equal ones, others hardly ever."""

    def __init__(self, words: np.ndarray):
        x = (words.astype(np.uint64) + np.uint64(1)) * _MIX
        x = (x ^ (x >> np.uint64(29))) * _BASE
        self.size = len(words)
        self.powers = np.multiply.accumulate(np.append(np.uint64(1), np.full(len(words), _BASE)))
        self.sums = np.append(np.uint64(0), np.cumsum((x ^ (x >> np.uint64(32))) * self.powers[:-1], dtype=np.uint64))

    def windows(self, width: int, until: int) -> np.ndarray:
        """Hashes of all windows of ``width`` words among the first ``until``, in a random order of size."""
        x = (self.sums[width:until + 1] - self.sums[:until + 1 - width]) * self.powers[until - width::-1]
        return (x ^ (x >> np.uint64(32))) * _MIX

    def agree(self, x: np.ndarray, y: np.ndarray, step: int, longest: int) -> np.ndarray:
        """How many words agree from x and y (x < y) on, forwards (step 1) or backwards before them (-1)."""
        found = np.zeros(len(x), np.int64)
        for size in (1 << k for k in range(longest.bit_length() - 1, -1, -1)):
            a, b = (x + found, y + found) if step > 0 else (x - found - size, y - found - size)
            inside = (a >= 0) & (b + size <= self.size)
            a, b = np.where(inside, a, 0), np.where(inside, b, 0)
            until_a, until_b = np.where(inside, a + size, 0), np.where(inside, b + size, 0)
            same = (self.sums[until_a] - self.sums[a]) * self.powers[y - x] == self.sums[until_b] - self.sums[b]
            found += size * (inside & same)
        return found


def _slide(values: np.ndarray, width: int, least: np.ufunc) -> np.ndarray:
    """``least`` over every window of ``width`` values, a power of two."""
    step = 1
    while step < width:
        values = least(values[:-step], values[step:])
        step *= 2
    return values


def equal_marks(hashes: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places of equal minimizers, from two to below four times ``scale`` apart.

    Within a stretch of a short period, the same minimizer comes back at every period. Only the first
    two of such a row are paired with all others; pairs further inside would extend to the same runs.
    """
    edge = np.zeros(scale - 1, np.uint64)
    highest = _slide(np.concatenate([edge, _slide(hashes, scale, np.minimum), edge]), scale, np.maximum)
    at = np.flatnonzero(highest == hashes)
    at = at[np.argsort(hashes[at], kind="stable")]
    group = np.cumsum(np.append(False, hashes[at[1:]] != hashes[at[:-1]]))
    key = group * (len(hashes) + 4 * scale) + at
    gap = np.diff(key, prepend=-len(hashes))
    inner = (gap <= scale // 2) & (gap == np.append(0, gap[:-1]))

    def pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low, high = np.searchsorted(key[right], key[left] + 2 * scale), np.searchsorted(key[right], key[left] + 4 * scale)
        n = high - low
        partner = np.arange(n.sum()) + np.repeat(low - (np.cumsum(n) - n), n)
        return np.repeat(at[left], n), at[right][partner]

    everything, outer = np.arange(len(at)), np.flatnonzero(~inner)
    found = pairs(outer, everything), pairs(np.flatnonzero(inner), outer)
    return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])


def find_runs(words: np.ndarray, sizes: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """Start, length and smallest period of every run of at least ``least`` words and two periods.

    ``words`` are the words of all texts as numbers, longest text first, each text followed by a number
    that occurs only there. ``sizes`` are the texts' numbers of words. Runs are in order of start, then period.
    """
    longest = int(sizes[0]) if len(sizes) else 0
    found = [lag_runs(words, lag, least) for lag in range(1, min(2 * FINEST, longest // 2 + 1))]
    scale, hashes = FINEST, Hashes(words) if longest >= 4 * FINEST else None
    while longest >= 4 * scale:
        until = int((sizes[sizes >= 4 * scale] + 1).sum())
        x, y = equal_marks(hashes.windows(scale, until), scale)
        start = x - hashes.agree(x, y, -1, longest)
        length = x + hashes.agree(x, y, 1, longest) - start + y - x
        stretch = lambda starts, lengths: starts * (len(words) + 1) + lengths
        # A run also repeats at multiples of its period: leave those out.
        known = np.concatenate([stretch(r[:, 0], r[:, 1]) for r in found])
        new = (length >= np.maximum(least, 2 * (y - x))) & ~np.isin(stretch(start, length), known)
        runs = np.unique(np.stack([start, length, y - x], 1)[new], axis=0)
        # Hashes may agree by chance; such periods are looked at word by word.
        doubted = {p for s, n, p in runs.tolist() if not np.array_equal(words[s:s + n - p], words[s + p:s + n])}
        found += [runs[~np.isin(runs[:, 2], list(doubted))], *(lag_runs(words, p, least) for p in doubted)]
        scale *= 2
    if not found:
        return np.empty((0, 3), np.int64)
    runs = np.concatenate(found)
    # The same among short periods.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def drop_repeats(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with the words of ``text`` (joined by single spaces) that no run repeats, and with the runs.

    Of each run the first period stays. ``n_words`` counts the words before, and ``runs`` holds start,
    length and period of each run, in words from 0. NULL and empty texts have no words and no runs, and
    become empty. Very long texts are taken whole. Repeated rows give repeated results. Columns named
    ``n_words`` or ``runs`` are replaced, all others stay. An empty table gives an empty result.
    """
    kept = [c for c in docs.columns if c not in ("text", "n_words", "runs")]
    same = docs.select(*[F.col(f"`{c}`") for c in kept])
    schema = same.select("*", F.lit("").alias("text"), F.lit(0).cast("long").alias("n_words"), F.lit(None).cast(
        "array<struct<start:long,length:long,period:long>>").alias("runs")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_groups(batch.column(len(kept))):
                part = [batch.column(i).slice(done, len(texts)) for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays([*part, *_without_repeats(texts, least)], names=schema.names)
                done += len(texts)

    return docs.select(*[F.col(f"`{c}`") for c in kept], "text").mapInArrow(run, schema)


def _without_repeats(texts: pa.Array, least: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    split = pc.ascii_split_whitespace(texts)
    full = pc.not_equal(split.flatten(), "")
    words, parent = split.flatten().filter(full), pc.list_parent_indices(split).filter(full).to_numpy()
    sizes = np.bincount(parent, minlength=len(texts))
    coded = words.dictionary_encode()
    order = np.argsort(-sizes, kind="stable")
    ends = np.cumsum(sizes[order] + 1)
    row = np.arange(ends[-1]) - ends[-1] - 1  # the end of each text stays a number of its own
    begins = np.empty(len(texts), np.int64)
    begins[order] = ends - sizes[order] - 1
    place = begins[parent] + np.arange(len(words)) - (np.cumsum(sizes) - sizes)[parent]
    row[place] = coded.indices.to_numpy()
    runs = find_runs(row, sizes[order], least)

    start, length, period = runs.T
    change = np.bincount(start + period, minlength=len(row) + 1) - np.bincount(start + length, minlength=len(row) + 1)
    stays = np.cumsum(change)[place] == 0
    lists = lambda of, values: pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(np.bincount(of, minlength=len(texts)))).astype(np.int32)), values)
    text = order[np.searchsorted(ends, start, side="right")]
    sorted_by_text = np.argsort(text, kind="stable")
    columns = [pa.array(c[sorted_by_text]) for c in (start - begins[text], length, period)]
    found = lists(text, pa.StructArray.from_arrays(columns, names=["start", "length", "period"]))
    return (pc.binary_join(lists(parent[stays], words.filter(pa.array(stays))), " "), pa.array(sizes.astype(np.int64)),
            found)
