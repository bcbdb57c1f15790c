"""Token counts and records against the tokenizer library (texts are made up)."""

import struct

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bullpen.llm.token_counts import count_tokens, prefix_token_counts
from bullpen.llm.token_records import frame, read_frame, read_token_records, write_token_records
from bullpen.llm.tokenizing import tokenizer_file

TEXTS = [None, "", " ", "Hello,  world's\n\n end", "we'll <|endoftext|> go  <|endoftext|>", "naïve 東京 😀 ²3", "a　 b\x85\tc " * 40]
PATH = tokenizer_file("byte_bpe_50k.json")


def encode(text):
    return Tokenizer.from_file(PATH).encode(text or "", add_special_tokens=False).ids


@pytest.fixture()
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x"), (None, "no id", "y")]
    return spark.createDataFrame(rows, "doc_id long, text string, tokens string")


def test_counts(docs):
    rows = count_tokens(docs, PATH, 4).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(encode(text)))
        assert row.n_tokens > 4 or row.kept_bytes == row.n_bytes


def test_count_of_every_prefix(docs):
    for row in prefix_token_counts(docs.where("doc_id < 6"), PATH).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.counts == [len(encode(text[:i])) for i in range(len(text) + 1)]


def test_records_round_trip(spark, docs, scratch):
    write_token_records(docs, f"{scratch}/tokens", PATH, [F.col("doc_id")])
    rows = sorted(read_token_records(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, 3, 3, 4, 5, 6]
    start = 0
    for row in rows:
        ids = encode("no id" if row.doc_id is None else TEXTS[row.doc_id]) + [0]
        assert row.start == start and np.frombuffer(row.tokens, "<u4").tolist() == ids
        start += len(ids)
    index = spark.read.parquet(f"{scratch}/tokens/index")
    assert index.agg(F.sum("n_tokens")).first()[0] == start


def test_no_documents(spark, docs, scratch):
    write_token_records(docs.limit(0), f"{scratch}/none", PATH, [F.col("doc_id")])
    assert read_token_records(spark, f"{scratch}/none").count() == 0
    assert count_tokens(docs.limit(0), PATH, 4).count() == 0


def test_damaged_record_is_refused():
    import io

    good = frame(b"payload")
    assert read_frame(io.BytesIO(good)) == b"payload" and struct.unpack("<Q", good[:8]) == (7,)
    for place in (0, 9, 14, len(good) - 1):
        bad = bytearray(good)
        bad[place] ^= 1
        with pytest.raises(ValueError):
            read_frame(io.BytesIO(bytes(bad)))
