"""Stages of the corpus pipeline on a few rows; the password is made up."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "en" if i else None, "s", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def test_stages_keep_columns_and_act(spark):
    long = " ".join(f"word{i} and more" for i in range(60))
    docs = _docs(spark, ["the cat sat on the mat " + long, "the cat sat on the mat " + long + " end", "my password: hunter2hunter2 is here", None, "12 34", "another clean text about cats"])
    kept = None
    for (_, stage), want in zip(corpus_pipeline.STAGES[:4], [{0, 1, 2, 5}, {0, 2, 5}, {0, 2, 5}, None]):
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        rows = docs.collect()
        kept = {r.doc_id: r.text for r in rows}
        assert want is None or set(kept) == want
        assert all(r.n_chars == len(r.text) for r in rows)
    assert "hunter2" not in "".join(kept.values())


def test_missing_and_repeated_ids_lose_no_text(spark):
    texts = [" ".join(f"{word}{i}" for i in range(30)) for word in ("red", "green", "blue", "grey")]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[3]), (None, texts[2])]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    want = sorted([("None", texts[0]), ("None", texts[1]), ("7", texts[2]), ("7", texts[3])])
    assert sorted((str(r.doc_id), r.text) for r in kept.collect()) == want
    mixed = corpus_pipeline.mixed_sources(spark, kept, "")
    assert {(str(r.doc_id), r.text) for r in mixed.collect()} == set(want)


def test_extra_columns_keep_their_values(spark):
    names = ["score", "lang_pred", "bits_per_byte", "secrets", "clean_text", "component_id"]
    docs = _docs(spark, ["the cat sat on the mat", "my password: hunter2hunter2 is here"]).selectExpr("*", *[f"'{n}' AS {n}" for n in names])
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, "")
        assert all(r[n] == n for r in docs.collect() for n in names)


def test_empty_table(spark):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, _docs(spark, ["a"]).where("doc_id > 5"), "").count() == 0


def test_run(spark, sf01):
    result = corpus_pipeline.run(spark, sf01)
    assert result.where("n_tokens = size(ids)").count() == result.count() > 500
