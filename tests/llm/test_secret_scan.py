"""The credentials in these tests are made up."""

import re

from ownerpulse.llm import bpe, secret_scan

RANDOM = "q7Zp9XkL2vRt8YwB4mNc6HsD"


def _scan(spark, *texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, clean_text string")
    return sorted(secret_scan.scan(docs, bpe.read_ranks()).collect())


def test_patterns_and_random_strings(spark):
    texts = [
        "über PassWord: 'hunter22-x' and token = short",
        "password: token: abcdefghij",  # the name after the colon is the value, and too short
        f"id AKIA{'Q7' * 8} or {'0af9' * 9}0",
        f"see {RANDOM} here",
        "digest " + "a1" * 20 + " uuid 123e4567-e89b-12d3-a456-426614174000 name some_long_identifier_name ----------------------------",
        None,
        "",
    ]
    rows = _scan(spark, *texts)
    spans = [[(s.kind, texts[r.id][s.start : s.end]) for s in r.secrets] for r in rows]
    assert spans == [
        [("assign", "PassWord: 'hunter22-x")],
        [],
        [("access", "AKIA" + "Q7" * 8), ("hex", "0af9" * 9 + "0")],
        [("random", RANDOM)],
        [("hex", "a1" * 20)],
        [],
        [],
    ]
    assert rows[0].clean_text == "über [redacted]' and token = short"
    assert [r.clean_text is None for r in rows] == [False, True, False, False, False, True, True]


def test_pattern_spans_equal_a_plain_search():
    text = (f"ſecret=aaaaaaaaaa secret=aaaaaaaa api_key:{'b' * 9}é APIKEY={'c' * 7} AKIA{'A' * 11} AKIAKIA{'B' * 12} " + "fe" * 16 + "g" + "fe" * 15) * 3
    patterns = {
        "assign": (r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 8),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
    }
    want = {(k, *m.span()) for k, (p, good) in patterns.items() for m in re.finditer(p, text) if good(m)}
    data = text.encode()
    found = secret_scan.find_spans(data, secret_scan._vocabulary(bpe.read_ranks()), 1.9)
    assert {s for s in secret_scan.in_code_points(data, found) if s[0] != "random"} == want


def test_random_letters_of_one_case_are_found(spark):
    keys = ["qzxvkwpjtrgbmhcnfydlqxzv", "XKQZVJWPGTRBMHDNCFYLQZXV", "zqkxvjwpgtrb_mhdncfylqzx77"]
    names = ["internationalization", "some_long_identifier_name", "MAXIMUM_NUMBER_OF_CONNECTIONS", "path/to/the/document2"]
    found = [[(s.kind, s.start) for s in r.secrets] for r in _scan(spark, *(f"see {x} here" for x in keys + names))]
    assert found == [[("random", 4)]] * len(keys) + [[]] * len(names)
