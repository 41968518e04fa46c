import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from anden.llm.packing import Encoder, pack, piece_lengths, write_buckets

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json") if "TOKENIZER_DIR" in os.environ else ""
pytestmark = pytest.mark.skipif(not FILE, reason="TOKENIZER_DIR is not set")

TEXTS = [None, "", " ", "word", " two  words ", "a\nb\n\n c", "tab\t x", "it's 3.5% — né x", "a   b", "x \ny", "<|endoftext|> end",
         " wide", "end ", "don't 's 't", "日本語 テキスト", "long word " * 3000]


def by_tokenizer(texts):
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.encode_special_tokens = True
    return [np.array(e.ids, np.uint32).tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_words_apart_equal_whole_texts():
    encoder, texts = Encoder(open(FILE).read()), [t or "" for t in TEXTS]
    assert encoder.ids(texts) == by_tokenizer(texts) == encoder.ids(texts)


def test_ids_equal_the_tokenizer_on_documents(data_root):
    texts = pq.read_table(os.path.join(data_root, "sf0.01", "documents.parquet"), columns=["text"])["text"].to_pylist()
    assert Encoder(open(FILE).read()).ids(texts) == by_tokenizer(texts)


def test_pieces_rebuild_every_document(spark, tmp_path):
    docs = spark.createDataFrame(list(enumerate(TEXTS)) + [(3, "word"), (None, "none")], "doc_id long, text string").selectExpr("*", "1 as length")
    pieces = pack(docs, FILE, 64)
    rows = pieces.collect()
    assert len({r.sequence_id for r in rows}) == len(rows) and {r.offset for r in rows} == {0}
    assert all(r.length & (r.length - 1) == 0 and len(r.ids) == 4 * r.length and r.length <= 64 for r in rows)
    for k, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r.doc_id == k), key=lambda r: (r.start, r.sequence_id))
        if k != 3:
            assert b"".join(r.ids for r in own) == by_tokenizer([text or ""])[0] + np.array([0], np.uint32).tobytes()
            assert {r.doc_tokens for r in own} == {sum(r.length for r in own)}
    write_buckets(pieces, str(tmp_path / "buckets"))
    assert spark.read.parquet(str(tmp_path / "buckets")).count() == len(rows)


def test_lengths():
    assert piece_lengths(13, 4) == [4, 4, 4, 1] and piece_lengths(1, 4) == [1] and piece_lengths(7, 8) == [4, 2, 1]
