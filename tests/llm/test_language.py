from collections import Counter
from math import log2

import numpy as np
from pyspark.sql import functions as F

from ownerpulse.llm import language


def _bits(texts, text):
    """Code length by the definition: longest known context first, escapes down to a flat code."""
    seen = Counter()
    for t in texts:
        t = b"\n\n\n" + t
        seen.update(t[i - n : i + 1] for i in range(3, len(t)) for n in range(4))
    follow = {}
    for gram, n in seen.items():
        follow.setdefault(gram[:-1], {})[gram[-1]] = n
    total, text = 0.0, b"\n\n\n" + text
    for i in range(3, len(text)):
        for n in (3, 2, 1, 0):
            after = follow.get(text[i - n : i])
            if after is None:
                continue
            room = sum(after.values()) + len(after)
            if text[i] in after:
                total -= log2(after[text[i]] / room)
                break
            total -= log2(len(after) / room)
        else:
            total += 8
    return total


def test_code_lengths_follow_the_definition():
    texts = {"aa": [b"abracadabra abra", b"cadabra"], "bb": [b"hocus pocus", "fidibüs".encode()]}
    found = [(i, w, n) for i, k in enumerate(texts) for t in texts[k] for w, n in zip(*np.unique(language.windows(t, 0, 99), return_counts=True))]
    model = language.build_model(list(texts), *(np.array(c) for c in zip(*found)))
    for text in (b"abra", b"pocus abra!", "ü".encode(), b"\x00zz", b"a"):
        np.testing.assert_allclose(model.code_lengths(text), [_bits(t, text) for t in texts.values()], rtol=1e-5)


def test_slices_of_a_long_text_add_up(monkeypatch):
    found = np.unique(language.windows(b"some text to learn", 0, 99), return_counts=True)
    model = language.build_model(["xx"], np.zeros(len(found[0]), int), *found)
    whole = model.code_lengths(b"some other text" * 50)
    monkeypatch.setattr(language, "_SLICE", 7)
    np.testing.assert_allclose(model.code_lengths(b"some other text" * 50), whole, rtol=1e-5)


def test_texts_without_letters_and_missing_labels(spark):
    rows = [(1, "the cat and the hat", "en", "x"), (2, None, "en", "x"), (3, "", None, "x"), (4, "12 !?", "en", "x"), (4, "12 !?", "en", "x")]
    docs = spark.createDataFrame(rows, "id int, text string, lang string, score string")
    model = language.fit(docs, key="id")
    got = {(r.id, r.lang_pred, r.score > 0) for r in language.identify(docs, model).collect()}
    assert got == {(1, "en", True), (2, "und", False), (3, "und", False), (4, "und", False)}
    assert language.fit(docs.where("id = 3"), key="id") is None
    assert {r.lang_pred for r in language.identify(docs, None).collect()} == {"und"}
    assert language.identify(docs.where("id > 9"), model).count() == 0


def test_held_out_accuracy(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").where("lang is not null and text is not null")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    model = language.fit(docs.where(~held_out), key="doc_id")
    found = language.identify(docs.where(held_out), model)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
