"""Fill-in-the-middle training texts: a text is cut in three and its middle moved to the end.

A model trained on such texts learns to write what belongs between a given beginning and end. The
cuts and the form of each text follow from a hash of its id, so they are the same in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolgrid.llm.tokens import text_groups

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 texts, how many are rearranged; of 100 rearranged ones, how many start with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
_ADDED = {"n": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long", "output": "string"}


def characters(texts: pa.Array) -> pa.ListArray:
    """The characters of each text, as slices of the texts' own bytes."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    flat = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int32)), pa.py_buffer(data))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, offsets - offsets[0]).astype(np.int32)), flat)


def pieces(units: pa.ListArray, first: pa.Array, last: pa.Array) -> list[pa.Array]:
    """The texts of the units before ``first``, from there to before ``last``, and from ``last`` on."""
    parent, flat = pc.list_parent_indices(units), units.flatten()
    ordinal = pc.subtract(pa.array(np.arange(len(flat))), units.offsets.cast(pa.int64()).take(parent))
    before, until = pc.less(ordinal, first.take(parent)), pc.less(ordinal, last.take(parent))
    found = []
    for role in (before, pc.and_not(until, before), pc.invert(until)):
        sizes = np.bincount(parent.filter(role).to_numpy(), minlength=len(units))
        lists = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), flat.filter(role))
        found.append(pc.binary_join(lists, ""))
    return found


def rearrange(texts: pa.Array, draws: list[pa.Array]) -> list[pa.Array]:
    """The columns of ``_ADDED`` for texts and four random numbers for each."""
    units = characters(texts)
    n = pc.list_value_length(units).cast(pa.int64())
    cuts = [pa.array(draw.to_numpy() % (n.to_numpy() + 1)) for draw in draws[:2]]
    first, last = pc.min_element_wise(*cuts), pc.max_element_wise(*cuts)
    prefix, middle, suffix = pieces(units, first, last)
    marked = pc.match_substring_regex(texts, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    plain = pc.or_(pc.or_(marked, pc.equal(n, 0)), pa.array(draws[2].to_numpy() % 100 >= REARRANGED))
    suffix_first = pa.array(draws[3].to_numpy() % 100 < SUFFIX_FIRST)
    outputs = [texts, pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, ""),
               pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")]
    choose = lambda *options: pc.case_when(pc.make_struct(plain, suffix_first), *options)
    none = pa.scalar(None, pa.int64())
    return [n, choose("plain", "spm", "psm"), pc.if_else(plain, none, first),
            pc.if_else(plain, none, pc.subtract(last, first)), choose(*outputs)]


def infill(docs: DataFrame, seed: int = 1) -> DataFrame:
    """``docs`` without ``text``, with ``output`` and how it was made.

    ``n`` is the number of characters and ``form`` is ``psm`` (prefix, suffix, middle), ``spm``
    (suffix, prefix, middle) or ``plain``; a plain text is unchanged, and ``prefix_chars`` and
    ``middle_chars`` are then NULL. Empty texts, NULL (as empty) and texts that hold a mark stay plain,
    so every output can be restored. Rows with equal ``doc_id`` (or none) are cut by the same numbers.
    Columns of ``docs`` with the names of new ones are replaced. An empty table gives an empty result.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    kept = [c for c in docs.columns if c != "text" and c not in _ADDED]
    same = docs.select(*[F.col(f"`{c}`") for c in kept])
    schema = same.select("*", *[F.lit(None).cast(kind).alias(name) for name, kind in _ADDED.items()]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_groups(batch.column(len(kept))):
                part = batch.slice(done, len(texts))
                new = rearrange(texts, part.columns[len(kept) + 1:])
                yield pa.RecordBatch.from_arrays([*part.columns[:len(kept)], *new], names=schema.names)
                done += len(texts)

    unused = "_" * max(map(len, docs.columns))  # with a digit, longer than any name in use
    numbered = [draw.alias(f"{unused}{i}") for i, draw in enumerate(draws)]
    return docs.select(*[F.col(f"`{c}`") for c in kept], "text", *numbered).mapInArrow(run, schema)


def restore(output: Column, form: Column) -> Column:
    """The text that an output was made of. Marks occur in rearranged outputs once each."""
    body = F.substring(output, len(PREFIX) + 1, 2**31 - 1)
    head, middle = F.substring_index(body, MIDDLE, 1), F.substring_index(body, MIDDLE, -1)
    split = lambda mark: (F.substring_index(head, mark, 1), F.substring_index(head, mark, -1))
    prefix, suffix = split(SUFFIX)
    suffix_first, prefix_last = split(PREFIX)
    return (F.when(form == "plain", output).when(form == "psm", F.concat(prefix, middle, suffix))
            .otherwise(F.concat(prefix_last, middle, suffix_first)))


def document_infills(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with digests of the output and of the text restored from it."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return infill(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))
