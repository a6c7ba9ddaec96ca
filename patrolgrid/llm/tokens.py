"""Exact tokenization of whole texts in Arrow batches.

The texts of a corpus repeat the same words over and over. A text is therefore cut where the
tokenizer never joins anything (before white space that follows something else), each different
piece is encoded once by the ``tokenizers`` library and remembered, and the ids of a text are put
together from its pieces. The result is the same as encoding the whole text.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How texts are split before byte-level merges apply.
BYTE_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A single space or line break between two characters that are surely not white space.
_GAP = r"([^\s\pZ\x{85}\x00\x0b\x1c-\x1f])([ \n][^\s\pZ\x{85}\x0b\x1c-\x1f])"
#: A full stop or comma that ends a word. No tokenizer here joins it to the word.
_STOP = r"(\pL)([.,][ \n])"
#: The same for tokenizers that lower-case: a dotted capital I then ends in a mark, which is no letter.
_LOWER_STOP = r"([^\PL\x{130}])([.,][ \n])"
_MARK = "\x00"
#: Pieces remembered per Python worker, with white space and without (words take less memory).
REMEMBERED = {True: 200_000, False: 600_000}
#: Bytes of text encoded at a time.
AT_A_TIME = 2_000_000
#: Words encoded in one call, and a word of a single token that is put after each of them.
TOGETHER, _AFTER = 200, "|"


class PieceEncoder:
    """Encodes texts with a serialized tokenizer, piece by piece.

    ``keeps_spaces`` tells byte-level tokenizers, whose tokens hold white space, from those that drop it.
    """

    def __init__(self, serialized: str, keeps_spaces: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(serialized)
        self._tokenizer.encode_special_tokens = True
        self._keeps_spaces = keeps_spaces
        self._forget()

    def _forget(self) -> None:
        """Pieces by number; their ids lie in a row, piece after piece."""
        self._known: dict[str, int] = {}
        self._ids, self._ends = array("I"), array("q", [0])

    def _pieces(self, texts: pa.Array) -> pa.Array:
        if not self._keeps_spaces:
            apart = pc.replace_substring_regex(pc.ascii_lower(texts), pattern=_LOWER_STOP, replacement=r"\1 \2")
            return pc.ascii_split_whitespace(apart)
        # Twice, as a match takes the character that the next one starts with.
        marked = pc.replace_substring_regex(texts, pattern=_STOP, replacement=rf"\1{_MARK}\2")
        for _ in range(2):
            marked = pc.replace_substring_regex(marked, pattern=_GAP, replacement=rf"\1{_MARK}\2")
        return pc.split_pattern(marked, _MARK)

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has."""
        found = [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.array([len(x) for x in found], np.int64)

    def _learn(self, pieces: list[str]) -> None:
        """Encode and remember new pieces. Words go many to a call, which takes half the time."""
        apart = pieces if self._keeps_spaces else [p for p in pieces if _AFTER in p]
        if not self._keeps_spaces:
            words = [p for p in pieces if _AFTER not in p]
            ids, _ = self._whole([f" {_AFTER} ".join([*words[i:i + TOGETHER], ""])
                                  for i in range(0, len(words), TOGETHER)])
            after = ids == self._tokenizer.encode(_AFTER, add_special_tokens=False).ids[0]
            self._remember(words, ids[~after], np.diff(np.flatnonzero(after), prepend=-1) - 1)
        self._remember(apart, *self._whole(apart))

    def _remember(self, pieces: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        self._known.update(zip(pieces, range(len(self._known), len(self._known) + len(pieces))))
        self._ends.frombytes((len(self._ids) + np.cumsum(lengths)).astype(np.int64).tobytes())
        self._ids.frombytes(ids.astype(np.uint32).tobytes())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin (and the last end)."""
        if self._keeps_spaces and pc.any(pc.match_substring(texts, _MARK)).as_py():
            ids, lengths = self._whole(texts.to_pylist())
            return ids, np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        pieces = self._pieces(texts)
        coded = pieces.flatten().dictionary_encode()
        different, order = coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False)
        if len(self._known) > REMEMBERED[self._keeps_spaces]:
            self._forget()
        self._learn([p for p in different if p not in self._known])
        numbers = np.fromiter(map(self._known.__getitem__, different), np.int64, len(different))[order]
        known_ends = np.array(self._ends)
        begins, ids = known_ends[numbers], np.array(self._ids)
        lengths = known_ends[numbers + 1] - begins
        ends = np.concatenate([[0], np.cumsum(lengths)])
        places = np.repeat(begins - ends[:-1], lengths) + np.arange(ends[-1])
        return ids[places], ends[pieces.offsets.to_numpy() - pieces.offsets[0].as_py()]


def text_groups(texts: pa.Array) -> Iterator[pa.Array]:
    """Runs of a few megabytes of texts, NULL as empty; a longer text is a run of its own."""
    texts = pc.fill_null(texts, "")
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // AT_A_TIME
    edges = [0, *(np.flatnonzero(np.diff(sizes)) + 1), len(texts)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield texts.slice(a, b - a)


_encoders: dict[int, PieceEncoder] = {}


def encoder(serialized: str, keeps_spaces: bool) -> PieceEncoder:
    """The worker's encoder for a tokenizer, with what it remembers from earlier tasks."""
    key = hash((serialized, keeps_spaces))
    if key not in _encoders:
        _encoders[key] = PieceEncoder(serialized, keeps_spaces)
    return _encoders[key]


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte sequences and their ranks, which are their ids, from a ``.tiktoken`` file."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def byte_characters() -> list[str]:
    """A printable character for each byte: itself if printable, else the next one above U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def byte_tokenizer(ranks: dict[bytes, int]) -> str:
    """A serialized byte-level tokenizer that merges by rank.

    Each longer token is the merge of the two parts that all lower ranks leave of it.
    """
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    shown = byte_characters()
    show = lambda token: "".join(shown[b] for b in token)
    merges = []
    for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            pairs = [ranks.get(a + b, rank) for a, b in zip(parts, parts[1:])]
            i = min(range(len(pairs)), key=pairs.__getitem__)
            if pairs[i] >= rank:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        if len(parts) == 2:
            merges.append((show(parts[0]), show(parts[1])))
    made = Tokenizer(models.BPE({show(t): r for t, r in ranks.items()}, merges, ignore_merges=True))
    made.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(BYTE_PATTERN), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return made.to_str()


def character_starts(text: bytes, sizes: np.ndarray) -> np.ndarray:
    """The character in which each token starts, from the tokens' lengths in bytes.

    A token may start within a character; it then shares that character with the one before.
    """
    first = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
    at = np.cumsum(sizes) - sizes
    return (np.cumsum(first) - 1)[at].astype(np.uint32)


def encode_bytes(docs: DataFrame, ranks_path: str, text: str = "text", offsets: bool = False) -> DataFrame:
    """``docs`` without ``text``, with ``n_tokens`` and ``ids`` (little-endian 32-bit numbers).

    With ``offsets``, ``starts`` holds the character in which each token starts, in the same form.
    NULL and empty texts have no ids. Columns of ``docs`` with the names of new ones are replaced.
    """
    ranks = read_ranks(ranks_path)
    serialized = byte_tokenizer(ranks)
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    added = ["n_tokens", "ids", *["starts"] * offsets]
    kept = [c for c in docs.columns if c not in {text, *added}]
    schema = T.StructType([*[docs.schema[c] for c in kept], T.StructField("n_tokens", T.LongType()),
                           *[T.StructField(c, T.BinaryType()) for c in added[1:]]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(serialized, True).encode
        for batch in batches:
            done = 0
            for texts in text_groups(batch.column(len(kept))):
                ids, ends = encode(texts)
                each = [ids[a:b] for a, b in zip(ends, ends[1:])]
                new = [pa.array(np.diff(ends)), pa.array([x.astype("<u4").tobytes() for x in each], pa.binary())]
                if offsets:
                    new.append(pa.array([character_starts(t.as_py().encode(), lengths[x]).astype("<u4").tobytes()
                                         if len(x) else b"" for t, x in zip(texts, each)], pa.binary()))
                same = [batch.column(i).slice(done, len(texts)) for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays([*same, *new], names=schema.names)
                done += len(texts)

    return docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`")).mapInArrow(run, schema)


def decode_bytes(encoded: DataFrame, ranks_path: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with ``ids`` replaced by ``decoded``, the bytes that they stand for.

    Bytes, since a token may end within a character: only whole sequences are sure to be text.
    """
    tokens = [b""] * (max((ranks := read_ranks(ranks_path)).values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    kept = [c for c in encoded.columns if c not in (ids, "decoded")]
    schema = T.StructType([*[encoded.schema[c] for c in kept], T.StructField("decoded", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                found = [b"".join(map(tokens.__getitem__, np.frombuffer(x.as_py() or b"", "<u4").tolist()))
                         for x in part.column(len(kept))]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:len(kept)], pa.array(found, pa.binary())], names=schema.names)

    return encoded.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{ids}`")).mapInArrow(run, schema)


def document_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and digests of its ids and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_bytes(docs, path).withColumn("ids_sha256", F.sha2("ids", 256))
    return decode_bytes(encoded, path).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
