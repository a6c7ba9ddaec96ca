"""Packing of tokenized documents into training sequences of a fixed length.

How to fill sequences depends only on how many pieces there are of each length, and there are no
more lengths than a sequence has tokens. So the plan is made from that small table, however many
documents there are, and the pieces are then dealt to the planned places by their rank among
pieces of equal length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolgrid.llm.staging import stage
from patrolgrid.llm.tokens import encoder, text_groups

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 1
#: Pieces of one length are numbered in so many independent groups.
RANK_GROUPS = 64


def plan_sequences(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Fillings and how often each is used, for ``counts[n]`` pieces of length n.

    Every filling starts with the longest piece left and takes the longest that fits, again and
    again. If a gap stays, its smallest piece makes way for two that fill the gap better. The
    filling is repeated while there are pieces for it, so there are about as many as lengths.
    """
    left, size = counts.astype(np.int64).copy(), len(counts) - 1
    plan = []
    while left.any():
        free = left.copy()

        def longest(room: int) -> int:
            fits = np.flatnonzero(free[:room + 1])
            return int(fits[-1]) if len(fits) else 0

        filling, gap = [], size
        while gap and (n := longest(gap)):
            times = min(gap // n, int(free[n]))
            filling += [n] * times
            free[n] -= times
            gap -= n * times
        if gap and len(filling) > 1:
            room = gap + filling[-1]
            first = np.flatnonzero(free[:room + 1])
            below = np.maximum.accumulate(np.where(free[:room + 1] > 0, np.arange(room + 1), 0))
            second = below[room - first]
            second = np.where((second == first) & (free[first] < 2), below[np.maximum(first - 1, 0)], second)
            both = np.where(second > 0, first + second, 0)
            if len(both) and both.max() > filling[-1]:
                i = int(both.argmax())
                free[filling.pop()] += 1
                filling += [int(first[i]), int(second[i])]
                free[first[i]] -= 1
                free[second[i]] -= 1
        used, need = np.unique(filling, return_counts=True)
        times = int((left[used] // need).min())
        left[used] -= need * times
        plan.append((filling, times))
    return plan


def places(plan: list[tuple[list[int], int]]) -> tuple[np.ndarray, ...]:
    """For runs of ranks of a length: length, first rank, first sequence and offset, in that order."""
    ranks: dict[int, int] = {}
    rows, sequence = [], 0
    for filling, times in plan:
        offset = 0
        for n in filling:
            rows.append((n, ranks.get(n, 0), sequence, offset))
            ranks[n] = ranks.get(n, 0) + times
            offset += n
        sequence += times
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 4).T)


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_LENGTH) -> DataFrame:
    """``pieces`` (with a column ``length`` from 1 to ``size``) with ``sequence_id`` and ``offset``.

    Pieces lie in their sequence without gaps or overlaps. ``pieces`` should be cheap to read
    again. Equal rows are different pieces. An empty table gives an empty result.
    """
    group = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in pieces.columns]), F.lit(RANK_GROUPS))
    grouped = pieces.withColumn("rank_group", group)
    sizes = grouped.groupBy("length", "rank_group").count()
    counts = np.zeros(size + 1, np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("count")).collect():
        counts[length] = n
    length, first, sequence, offset = places(plan_sequences(counts))
    keys, names = length << 48 | first, [*pieces.columns, "sequence_id", "offset"]

    before = F.sum("count").over(Window.partitionBy("length").orderBy("rank_group")) - F.col("count")
    starts = sizes.select("length", "rank_group", before.alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "rank_group").orderBy(F.lit(0)))
    ranked = (grouped.withColumn("own", own).join(F.broadcast(starts), ["length", "rank_group"])
              .select(*[F.col(f"`{c}`") for c in pieces.columns], (F.col("before") + F.col("own") - 1).alias("rank")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            at = np.searchsorted(keys, batch.column("length").to_numpy() << 48 | rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence[at] + rank - first[at]), pa.array(offset[at])],
                names=names)

    fields = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return ranked.mapInArrow(place, fields.schema)


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_LENGTH) -> DataFrame:
    """The pieces of every document: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    A document's ids end with ``END_OF_DOCUMENT``, so an empty or NULL text is one piece of one
    id. Only documents longer than ``size`` are cut. Repeated rows give repeated pieces.
    """
    serialized = Path(tokenizer_path).read_text()
    key = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(serialized, False).encode
        for batch in batches:
            done = 0
            for texts in text_groups(batch.column(1)):
                ids, ends = encode(texts)
                rows = []
                for i, (a, b) in enumerate(zip(ends, ends[1:])):
                    own = np.append(ids[a:b], END_OF_DOCUMENT).astype("<u4")
                    rows += [(done + i, k, start, len(part := own[start:start + size]), zlib.crc32(part.tobytes()))
                             for k, start in enumerate(range(0, len(own), size))]
                doc, piece, start, length, crc = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])
                done += len(texts)

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {key}, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(stage(tokenize_pieces(docs, path)))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, packed into as few sequences as possible."""
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
