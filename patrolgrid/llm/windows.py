"""Packing of tokenized documents in their own order, cut where it hurts least.

The documents of a partition are one long row of tokens, divided into windows of at most
``SEQUENCE_LENGTH``. A window may end after a document for free, after a sentence at some cost, and
elsewhere only within very long sentences, at a higher cost. A dynamic programme finds the division
with the least sum of padding and such costs. As documents stay where they are, there is no shuffle,
and a lost task is simply run again with the same result.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolgrid.llm.tokens import encoder, text_groups

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 1
#: A sentence longer than this may be cut after every so many tokens.
LONGEST_SENTENCE = 256
#: What cuts cost, in tokens of padding: after a sentence, and within one.
SENTENCE_CUT, WORD_CUT = 8, 64
#: What every window costs, so that short ones are not used without need.
WINDOW_COST = 16


def padding(length: np.ndarray, size: int = SEQUENCE_LENGTH) -> np.ndarray:
    """Tokens added to windows of ``length`` tokens: none at a power of two, else up to ``size``."""
    return np.where(length & (length - 1) == 0, 0, size - length)


def cut_places(ids: np.ndarray, ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where windows may end, and what a cut there costs.

    ``ends`` are the ends of documents in ``ids``; ``ends_sentence`` tells so for each token id.
    """
    stops = np.flatnonzero(ends_sentence[ids]) + 1
    known = np.union1d(stops, ends)
    gaps = np.diff(known, prepend=0)
    long = np.flatnonzero(gaps > LONGEST_SENTENCE)
    times = (gaps[long] - 1) // LONGEST_SENTENCE
    step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + 1
    within = np.repeat(known[long] - gaps[long], times) + step * LONGEST_SENTENCE
    places = np.union1d(known, within)
    cost = np.full(len(places), SENTENCE_CUT)
    cost[np.searchsorted(places, within)] = WORD_CUT
    cost[np.searchsorted(places, ends)] = 0
    return places, cost


def divide(places: np.ndarray, cost: np.ndarray, size: int = SEQUENCE_LENGTH) -> np.ndarray:
    """The ends of the windows that make padding and cuts cheapest; the last place is always one.

    A padded window from i to j costs ``best[i] + i`` plus what depends on j alone, so the best i is
    the front of a queue in which ``best[i] + i`` rises. Windows of a power of two have no padding
    and are tried one by one. ``places`` must rise by at most ``size``.
    """
    at = np.concatenate([[0], places])
    order = np.full(at[-1] + 1, -1, np.int32)
    order[at] = np.arange(len(at))
    exact = [(first := int(np.searchsorted(at, 1 << k))) + np.flatnonzero(order[at[first:] - (1 << k)] >= 0)
             for k in range(size.bit_length()) if 1 << k <= size]
    ends = np.concatenate(exact)
    starts = order[at[ends] - np.repeat([1 << k for k in range(len(exact))], [len(x) for x in exact])]
    sorted_by_end = np.argsort(ends, kind="stable")
    next_end = iter([*ends[sorted_by_end].tolist(), len(at)])
    next_start = iter(starts[sorted_by_end].tolist())

    where, price = at.tolist(), [0, *(cost + WINDOW_COST).tolist()]
    best, source = [0] * len(where), [0] * len(where)
    sums, queue, front = [0], [0], 0
    end = next(next_end)
    for j in range(1, len(where)):
        here = where[j]
        while where[queue[front]] < here - size:
            front += 1
        i, least = queue[front], sums[front] + size - here
        while end == j:
            start = next(next_start)
            if best[start] < least:
                i, least = start, best[start]
            end = next(next_end)
        source[j] = i
        best[j] = least = least + price[j]
        least += here
        while len(sums) > front and sums[-1] >= least:
            sums.pop()
            queue.pop()
        sums.append(least)
        queue.append(j)
    found, j = [], len(where) - 1
    while j:
        found.append(where[j])
        j = source[j]
    return np.array(found[::-1], np.int64)


def sentence_ends(serialized: str) -> np.ndarray:
    """For each token id, whether the token is the end of a sentence (a full stop, or one with a quote)."""
    vocabulary = json.loads(serialized)["model"]["vocab"]
    ends = np.zeros(max(vocabulary.values()) + 1, bool)
    for token, i in vocabulary.items():
        word = token.removesuffix("</w>")
        ends[i] = word != token and word.rstrip("\"')]").endswith((".", "!", "?"))
    return ends


def pack_in_order(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a window, and the piece's token ids.

    Takes ``doc_id`` and ``text``; other columns are left out. ``ids`` are little-endian unsigned
    32-bit numbers. A document's ids end with ``END_OF_DOCUMENT``, so an empty or NULL text is one
    id. Repeated rows, also those with the same or no ``doc_id``, are packed each for itself. Texts
    are tokenized some megabytes at a time, and a window ends with them; a longer text is taken whole
    and cut into many windows. An empty table gives an empty result.
    """
    serialized = Path(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text()
    key = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, stops = encoder(serialized, False).encode, sentence_ends(serialized)
        sequence = TaskContext.get().partitionId() << 33
        for batch in batches:
            done = 0
            for texts in text_groups(batch.column(1)):
                ids, ends = encode(texts)
                ids = np.insert(ids, ends[1:], END_OF_DOCUMENT).astype("<u4")
                ends = ends + np.arange(len(ends))
                windows = np.concatenate([[0], divide(*cut_places(ids, ends[1:], stops))])
                edges = np.union1d(ends, windows)
                starts, lengths = edges[:-1], np.diff(edges)
                doc = np.searchsorted(ends, starts, side="right") - 1
                window = np.searchsorted(windows, starts, side="right") - 1
                data = pa.Array.from_buffers(
                    pa.binary(), len(starts), [None, pa.py_buffer((4 * edges).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(done + doc)), pa.array(starts - ends[doc]), pa.array(lengths),
                     data, pa.array(np.diff(ends)[doc]), pa.array(sequence + window),
                     pa.array(starts - windows[window])], names=names)
                sequence += len(windows) - 1
                done += len(texts)

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {key}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def ordered_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed in their own order, with a checksum of each piece's ids."""
    packed = pack_in_order(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
