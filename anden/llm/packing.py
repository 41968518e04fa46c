"""Token sequences for training, one document per sequence.

A document's tokens are cut into pieces whose lengths are powers of two, the
binary digits of its token count. Pieces of one length form a bucket from which
batches are drawn, so a sequence needs no padding and never crosses documents.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anden.llm.batches import map_batches, text_column, text_slices

#: Encoded words that a Python worker remembers before it starts anew.
REMEMBERED_WORDS = 1_000_000
#: How byte-level vocabularies of this kind cut texts into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_encoders: dict[str, Encoder] = {}


def byte_ranks(definition: str) -> dict[bytes, int]:
    """The byte strings of a byte-level vocabulary and their ids, which are also the order of its merges.

    Such vocabularies write printable bytes as themselves and the others as the characters from 256 up.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in printable)
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    parsed = json.loads(definition)
    added = {token["content"] for token in parsed.get("added_tokens", [])}
    return {bytes(byte_of[c] for c in token): k for token, k in parsed["model"]["vocab"].items() if token not in added}


class Encoder:
    """Byte-level BPE ids of texts, each distinct word encoded once.

    A single space between two other characters always starts a new word for
    the tokenizer, so such words can be encoded apart. Texts with other spacing
    are encoded whole. Names of special tokens in a text are ordinary text.
    """

    def __init__(self, definition: str):
        import tiktoken

        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=WORD_PATTERN, mergeable_ranks=byte_ranks(definition), special_tokens={})
        self.words: dict[str, bytes | None] = {}

    def encode(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def ids(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        split = [text[1:].split(" ") for text in texts]  # a space at the start belongs to the first word
        near: dict[str, bytes | None] = {}
        for word in set().union(*(parts[1:] for parts in split)):
            if word not in self.words:
                apart = word and not word[0].isspace() and not word[-1].isspace()
                self.words[word] = self.encode(" " + word) if apart else None
            near[word] = self.words[word]
        found = []
        for text, parts in zip(texts, split):
            first, rest = text[:1] + parts[0], [near[w] for w in parts[1:]]
            found.append(self.encode(text) if None in rest or first[-1:].isspace() else self.encode(first) + b"".join(rest))
        return found


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Full pieces of the longest length, then one for each binary digit of what is left."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def pack(docs: DataFrame, tokenizer_file: str, max_length: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece: ``doc_id``, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset``.

    Every document's ids are followed by ``end_id``; ``ids`` holds a piece's ids
    as little-endian unsigned 32-bit numbers. ``length`` is a power of two up to
    ``max_length`` (itself one) and names the piece's bucket. A piece is a
    sequence of its own, so ``offset`` is 0. Null and empty texts are one piece
    of the end id; repeated rows are packed each time.
    """
    if max_length & (max_length - 1) or max_length < 1:
        raise ValueError("max_length must be a power of two")
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())
    end = np.array([end_id], np.uint32).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_file not in _encoders:
            _encoders[tokenizer_file] = Encoder(definition.value)
        encoder = _encoders[tokenizer_file]
        for part in text_slices(batches):
            rows, starts, lengths, ids, totals = [], [], [], [], []
            for row, tokens in enumerate(encoder.ids(text_column(part).to_pylist())):
                tokens += end
                start, total = 0, len(tokens) // 4
                for length in piece_lengths(total, max_length):
                    rows.append(row), starts.append(start), lengths.append(length), totals.append(total)
                    ids.append(tokens[4 * start : 4 * (start + length)])
                    start += length
            yield pa.record_batch({
                "doc_id": part.column("doc_id").take(pa.array(rows, pa.int64())), "start": pa.array(starts, pa.int64()),
                "length": pa.array(lengths, pa.int64()), "ids": pa.array(ids, pa.binary()), "doc_tokens": pa.array(totals, pa.int64())})

    pieces = map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run,
                         "doc_id long, start long, length long, ids binary, doc_tokens long")
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Writes packed pieces with a folder per length, from which batches of equal length are read."""
    pieces.write.partitionBy("length").parquet(path)
