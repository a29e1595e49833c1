"""Texts with bytes that aren't valid UTF-8, and very long ones, in all operators that read texts."""

import time

import pytest
from pyspark.sql import functions as F

from ownerpulse.llm import bpe, mixing, near_duplicates, secret_scan, simhash, wrappers


@pytest.fixture(scope="module")
def broken(spark):
    """Made-up texts; the last ones end in the middle of a character."""
    start = "one two three four five six seven eight nine ten eleven twelve token: abcdefgh12 "
    rows = [(i, (start * n).encode() + end) for i, (n, end) in enumerate([(1, b""), (1, b"\xff\xfe x"), (1, b"\xff\xfe x"), (30_000, b"\xe3\x81")])]
    return spark.createDataFrame(rows, "doc_id long, raw binary").selectExpr("doc_id", "CAST(raw AS STRING) AS text", "'s' AS source")


def test_bytes_come_back_from_tokens(broken):
    ranks = bpe.read_ranks()
    coded = bpe.decode(bpe.encode(broken.withColumn("same", F.col("text").cast("binary")), ranks), ranks)
    assert coded.where("decoded = same").count() == 4


def test_other_operators_finish(broken):
    assert [len(r.secrets) for r in secret_scan.scan(broken, bpe.read_ranks()).orderBy("doc_id").collect()] == [1, 1, 1, 30_000]
    assert [r.component_id for r in near_duplicates.near_duplicates(broken, width=3, percent=90).orderBy("doc_id").collect()][1:3] == [1, 1]
    assert [r.component_id for r in simhash.near_fingerprints(broken).orderBy("doc_id").collect()][1:3] == [1, 1]
    assert mixing.mix(broken).count() == 4
    pages = broken.selectExpr("doc_id AS page_id", "'http://a.example/' AS url", "text AS html")
    assert [r.text.split()[0] for r in wrappers.extract(pages).collect()] == ["one"] * 4


def test_many_secrets_take_linear_time():
    """A made-up password and a made-up key, many times."""
    vocabulary = secret_scan._vocabulary(bpe.read_ranks())
    text = b"password: hunter2hunter2 and q8Zk2LxV9bTf4RwYc7Np " * 20_000
    began = time.process_time()
    found = secret_scan.find_spans(text, vocabulary, 1.9)
    assert time.process_time() - began < 10 and {k for k, _, _ in found} == {"assign", "random"} and len(found) == 40_000
