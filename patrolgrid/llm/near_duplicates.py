"""Near-duplicate documents by weighted MinHash, banding and exact verification.

Every text is a weighted set of five-word shingles. Its signature comes from exponential arrival
times: a shingle of weight w arrives at random registers at rate w, and each register keeps the
shingle that came first. Shingles stop as soon as they are later than every register's first,
so a signature costs about as much for a long text as for a short one. Two texts agree in a
register with the probability Jaccard similarity of their shingles. Here each different shingle of a
text weighs the same, which makes that the share of shingles they have in common: the measure by
which pairs are verified. A sentence repeated a hundred times doesn't hide what two texts share.

Texts with equal words are one node from the start. Nodes that agree in a band of registers meet
in a bucket, where each is compared with one pivot only, the node that meets most others; so a
bucket of n nodes costs n comparisons. Buckets that still hold unconnected nodes get another pivot.
That connects large groups cheaply. What is unconnected then is joined on rare shingles, which
leaves out no similar pair.

Whole texts are never moved between tasks: the shingles of texts that meet others are written once,
as sets of numbers, and these are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolgrid.llm.expressions import bitmap, has_bit
from patrolgrid.llm.staging import stage
from patrolgrid.llm.tokens import text_groups

WORDS, SIMILARITY = 5, 0.8
#: Texts of similarity 0.8 miss each other in all bands about once in 20,000 pairs.
BANDS, ROWS = 25, 5
#: Shingles are counted in so many slots to tell rare ones from common ones, in 8 MB at any corpus size.
SLOTS = 2 ** 20
#: How often buckets get a pivot before what is unconnected is joined on rare shingles.
PIVOTS = 2
#: Which texts or nodes a step needs is told by this many bits (4 MB), at any corpus size. When most
#: of them are set, more rows than needed are read, and a join drops them.
BITS = 2 ** 25
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                     0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hashes of 64-bit numbers."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of all texts, and the number of the text that each comes from.

    Words are runs of letters and digits, whatever their case. A text of fewer than five words
    is one shingle. One without words has its own characters as its only shingle.
    """
    plain = pc.replace_substring_regex(pc.utf8_lower(texts), pattern=r"[^\pL\pN]+", replacement=" ")
    lists = pc.ascii_split_whitespace(pc.utf8_trim(plain, characters=" "))
    coded = lists.flatten().dictionary_encode()
    known = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    word = np.append(known[coded.indices.to_numpy()], np.zeros(WORDS, np.uint64))
    begins = lists.offsets.to_numpy()[:-1].astype(np.int64)
    sizes = np.diff(lists.offsets.to_numpy()).astype(np.int64)
    counts = np.maximum(1, sizes - WORDS + 1)
    text = np.repeat(np.arange(len(texts)), counts)
    at = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + begins[text]
    found = np.zeros(len(text), np.uint64)
    for k in range(WORDS):
        found += np.where(k < sizes[text], word[at + k], np.uint64(0)) * _FACTORS[k]
    blank = plain.to_numpy(zero_copy_only=False)[text] if (sizes <= 1).any() else None
    if blank is not None:
        empty = np.flatnonzero([not x.strip() for x in blank])
        raw = texts.take(pa.array(text[empty])).to_numpy(zero_copy_only=False)
        found[empty] = pd.util.hash_array(raw.astype(object), categorize=False)
    return mixed(found), text


def signatures(shingle: np.ndarray, text: np.ndarray, n: int, registers: int, power: float = 0.0) -> np.ndarray:
    """An (n, registers) array of the first shingle to arrive in each register of each text.

    A shingle weighs its number of occurrences in the text to the given power.
    """
    _, at, count = np.unique(mixed(shingle + mixed(text.astype(np.uint64))), return_index=True, return_counts=True)
    weight = count ** power
    shingle, text = shingle[at], text[at]
    first = np.full(n * registers, np.inf)
    owner = np.zeros(n * registers, np.uint64)
    time, state = np.zeros(len(at)), shingle.copy()
    while len(shingle):
        state = mixed(state + np.uint64(0x9E3779B97F4A7C15))
        uniform = (state >> np.uint64(11)) * 2.0 ** -53
        time = time - np.log1p(-uniform) / weight
        slot = text * registers + (mixed(state ^ _FACTORS[1]) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = first[slot] == time
        owner[slot[won]] = shingle[won]
        alive = time < first.reshape(n, registers).max(1)[text]
        shingle, text, weight, time, state = (x[alive] for x in (shingle, text, weight, time, state))
    return owner.reshape(n, registers)


def _nodes(found: np.ndarray, text: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A number for each text that follows from its shingles and their order."""
    return np.add.reduceat(mixed(found + (np.arange(len(text)) - begins[text]).astype(np.uint64)), begins).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for texts in text_groups(batch.column(2)):
            found, text = shingles(texts)
            begins = np.searchsorted(text, np.arange(len(texts)))
            node = _nodes(found, text, begins)
            owner = signatures(found, text, len(texts), BANDS * ROWS).reshape(len(texts), BANDS, ROWS)
            keys = mixed((owner * _FACTORS[:ROWS]).sum(2) + np.arange(BANDS, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays(
                [*(c.slice(done, len(texts)) for c in batch.columns[:2]), pa.array(node),
                 pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.view(np.int64).ravel())],
                names=["id_key", "text_key", "node", "bands"])
            done += len(texts)


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Node and its different shingles, in order."""
    for batch in batches:
        for texts in text_groups(batch.column(0)):
            found, text = shingles(texts)
            begins = np.searchsorted(text, np.arange(len(texts) + 1))
            sets = [np.unique(found[a:b]).astype("<u8").tobytes() for a, b in zip(begins, begins[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(_nodes(found, text, begins[:-1])), pa.array(sets, pa.binary())],
                                             names=["node", "shingles"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        def enough(a: pa.Scalar, b: pa.Scalar) -> bool:
            x, y = np.frombuffer(a.as_py(), "<u8"), np.frombuffer(b.as_py(), "<u8")
            if min(len(x), len(y)) < SIMILARITY * max(len(x), len(y)):
                return False
            both = len(np.intersect1d(x, y, assume_unique=True))
            return both >= SIMILARITY * (len(x) + len(y) - both)

        kept = [enough(a, b) for a, b in zip(batch.column(2), batch.column(3))]
        yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(kept, pa.bool_()))


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(SLOTS)).astype(np.int64)


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SLOTS, np.int64)
    for batch in batches:
        for shingles in batch.column(0):
            np.add.at(counts, _slots(np.frombuffer(shingles.as_buffer(), "<u8")), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["slot", "n"])


def unconnected_pairs(sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes with different roots, among them all that are similar.

    ``sets`` has ``node``, ``root`` and ``shingles``. Every set is put in the same order, rare
    shingles first. The first shingle that two similar sets share has all others that they share
    behind it, in both; so it comes early, and only early shingles are joined.
    """
    counted = sets.select("shingles").mapInArrow(_slot_counts, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    shared = counted.where("n > 1").toArrow()
    counts = np.ones(SLOTS, np.int64)
    counts[shared["slot"].to_numpy()] = shared["n"].to_numpy()

    def early(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, root, shingles in zip(*batch.columns):
                found = np.frombuffer(shingles.as_buffer(), "<u8")
                n = counts[_slots(found)]
                order = np.lexsort((found, n))[:len(found) - math.ceil(SIMILARITY * len(found) - 1e-6) + 1]
                rest = len(found) - np.arange(len(order))
                some = n[order] > 1
                if some.any():
                    columns = found[order][some].view(np.int64), rest[some]
                    same = [np.full(some.sum(), x) for x in (node.as_py(), root.as_py(), len(found))]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, (*columns, *same))],
                                                     names=["shingle", "rest", "node", "root", "size"])

    rows = stage(sets.select("node", "root", "shingles").mapInArrow(
        early, "shingle long, rest long, node long, root long, size long"))
    # Of two different roots at least one is not the largest, so a large group is not joined with itself.
    largest = (rows.groupBy("shingle", "root").count().groupBy("shingle")
               .agg(F.max(F.struct("count", "root"))["root"].alias("largest"), F.count("*").alias("roots"))
               .where("roots > 1").select("shingle", "largest"))
    rows = stage(rows.join(largest, "shingle"))
    others = rows.where("root != largest").select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("rest", "node", "root", "size")])
    enough = F.least("rest", "other_rest") * (1 + SIMILARITY) >= SIMILARITY * (F.col("size") + F.col("other_size")) - 1e-6
    return (rows.join(others, "shingle").where((F.col("root") != F.col("other_root")) & enough)
            .select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).distinct())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is connected to, for nodes with links (a, b).

    Neighbours are handed to the least of them, first from the larger ones, then from the
    smaller ones, until only stars are left. No step gathers the neighbours of a node.
    """
    edges, before = stage(links.where("a != b")), None
    while True:
        both = edges.select("a", "b").union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        small = down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m"))
        edges = stage(small.where("a != b").distinct())
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def _keys(text: Column) -> list[Column]:
    return [F.xxhash64("doc_id").alias("id_key"), F.xxhash64(text).alias("text_key")]


def _among(rows: DataFrame, number: Column, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose ``number`` is one of ``wanted``, and a few others. No row is moved for it."""
    kept = rows.crossJoin(F.broadcast(bitmap(wanted, BITS)))
    return kept.where(has_bit(F.col("bits"), number, BITS)).drop("bits")


def _sets_of(rows: DataFrame, sketches: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and its different shingles. Only one text of each node is looked at, where it lies."""
    one = F.min(F.xxhash64("id_key", "text_key"))
    wanted = sketches.groupBy("node").agg(one.alias("number")).join(nodes, "node", "left_semi")
    texts = _among(rows.select("id_key", "text_key", "text"), F.xxhash64("id_key", "text_key"), wanted.select("number"))
    return texts.select("text").mapInArrow(_shingle_sets, "node long, shingles binary").dropDuplicates(["node"])


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """A row for each row of ``docs``: ``doc_id``, ``text_key`` and ``class_id``.

    Documents are in one class if a chain of texts leads from one to the other in which each has
    a similarity of at least 0.8 to the next. ``class_id`` is the least ``doc_id`` of the class,
    NULL last. NULL counts as an empty text, and all empty texts are copies of each other. Texts of any
    length are read whole, and an empty table has no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", *_keys(text), text.alias("text"))
    sketches = stage(rows.select("id_key", "text_key", "text").mapInArrow(
        _sketch, "id_key long, text_key long, node long, bands array<long>"))
    meetings = sketches.select(F.explode("bands").alias("key"), "node").distinct()
    sizes = meetings.groupBy("key").count().where("count > 1")
    meetings = stage(meetings.join(sizes, "key"))
    reach = meetings.groupBy("node").agg(F.sum("count").alias("reach"))
    sets = stage(_sets_of(rows, sketches, reach))

    def similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
        needed = pairs.select(F.explode(F.array("a", "b")).alias("number"))
        own = _among(sets, F.col("node"), needed)
        side = lambda name: own.select(F.col("node").alias(name), F.col("shingles").alias(f"{name}_set"))
        return stage(pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_set", "b_set")
                     .mapInArrow(_similar, "a long, b long"))

    def unfinished(roots: DataFrame | None) -> DataFrame:
        """``key``, ``node`` and ``root`` in the buckets that hold more than one root."""
        own = F.col("node").alias("root") if roots is None else F.coalesce("root", "node").alias("root")
        members = meetings if roots is None else meetings.join(roots, "node", "left")
        members = members.select("key", "node", own)
        several = members.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
        return stage(members.join(several.select("key"), "key"))

    links = tested = roots = None
    members = unfinished(None)
    for turn in range(PIVOTS):
        rank = F.col("reach") if turn == 0 else F.xxhash64("key", "node", F.lit(turn))
        ranked = members.join(reach, "node") if turn == 0 else members
        pivots = ranked.groupBy("key").agg(F.max(F.struct(rank.alias("rank"), "node", "root")).alias("pivot"))
        pairs = (members.join(pivots, "key").where("root != pivot.root")
                 .select(F.least("node", "pivot.node").alias("a"), F.greatest("node", "pivot.node").alias("b")).distinct())
        pairs = stage(pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti"))
        new = similar(pairs, sets)
        if not new.isEmpty():
            links = new if links is None else links.union(new)
            roots = components(links)
            members = unfinished(roots)
        if members.isEmpty():
            break
        tested = pairs if tested is None else tested.union(pairs)

    unconnected = members.select("node", "root").distinct()
    if not members.isEmpty():
        own = _among(sets, F.col("node"), members.select(F.col("node").alias("number"))).join(unconnected, "node")
        new = similar(unconnected_pairs(stage(own)), sets)
        if not new.isEmpty():
            roots = components(new if links is None else links.union(new))

    members = sketches.select("id_key", "text_key", "node")
    if roots is not None:
        members = members.join(roots, "node", "left").withColumn("node", F.coalesce("root", "node"))
    owned = rows.select("doc_id", "id_key", "text_key").join(members.select("id_key", "text_key", "node").distinct(), ["id_key", "text_key"])
    owned = stage(owned.select("doc_id", "text_key", "node"))
    return owned.join(owned.groupBy("node").agg(F.min("doc_id").alias("class_id")), "node").drop("node")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class: that of the least ``doc_id``, then the least text hash."""
    least = (group_near_duplicates(docs).where("doc_id <=> class_id")
             .groupBy("class_id").agg(F.min("text_key").alias("text_key")))
    kept = least.select(F.xxhash64("class_id").alias("_id_key"), F.col("text_key").alias("_text_key"))
    names = [F.col(f"`{c}`") for c in docs.columns]
    keyed = docs.withColumns({"_id_key": F.xxhash64("doc_id"), "_text_key": F.xxhash64(F.coalesce("text", F.lit("")))})
    return keyed.join(kept, ["_id_key", "_text_key"], "left_semi").dropDuplicates(["_id_key", "_text_key"]).select(*names)


def document_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return group_near_duplicates(docs).select("doc_id", "class_id")
