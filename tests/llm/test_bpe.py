import random

import pytest
import tiktoken

from ownerpulse.llm import bpe


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks()


def test_equals_merging_by_rank(ranks):
    own = bpe.codec(ranks)
    library = tiktoken.Encoding("ranks", pat_str=bpe.SPLIT, mergeable_ranks=bpe.parse_ranks(ranks), special_tokens={})
    pick = random.Random(5)
    parts = ["a", "b", " ", "é", "日本", "\n", "the", "ing", "==", "\t", "0", "'s", " ", "😀", "<|endoftext|>", "ß", "Zz"]
    texts = ["".join(pick.choices(parts, k=pick.randrange(80))) for _ in range(2000)]
    assert [own.encode(t).tolist() for t in texts] == [library.encode_ordinary(t) for t in texts]
    long = "abcab" * 4000
    assert own.encode(long).tolist() == library.encode_ordinary(long)


def test_forgotten_words_are_encoded_again(ranks, monkeypatch):
    monkeypatch.setattr(bpe, "_WORDS_KEPT", 3)
    own, text = bpe.BytePairCodec(bpe.parse_ranks(ranks)), "one two three four five six one two three four one two"
    assert own.encode(text).tolist() == bpe.codec(ranks).encode(text).tolist()


def test_round_trip_of_rows(spark, ranks):
    rows = [(1, "Grüße, world  \n", "x"), (2, None, "x"), (3, "", "x"), (3, "", "x"), (4, "\x00" * 50, "x")]
    docs = spark.createDataFrame(rows, "id int, text string, other string")
    coded = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    assert sorted((r.id, bytes(r.decoded).decode()) for r in coded) == sorted((i, t or "") for i, t, _ in rows)
    assert [r.ids for r in coded if r.id in (2, 3)] == [[], [], []]
    assert bpe.encode(docs.where("id > 9"), ranks).count() == 0
