"""Fingerprints, licence digests and URL lists, which are all column expressions."""

import hashlib
import textwrap
from datetime import date
from pathlib import Path

from pyspark.sql import functions as F

from ownerpulse.llm import fingerprint, licenses, url_filter


def test_fingerprints_tell_equal_and_edited_texts(spark):
    text = "First one. Second one!\nThird line here.\n" + "".join(f"Sentence {i}. " for i in range(40))
    rows = [(1, text), (2, text), (3, text.replace("Sentence 20", "Sentence twenty")), (4, "Else."), (5, None), (6, ""), (7, text + " ")]
    prints = {r.id: r.p for r in fingerprint.add_fingerprint(spark.createDataFrame(rows, "id int, text string"), "text", "p").collect()}
    assert prints[1] == prints[2] and prints[5] == prints[6]
    assert len({p[:64] for p in prints.values()}) == 5
    pairs = spark.createDataFrame([(k, prints[1], prints[k]) for k in prints], "id int, a string, b string")
    near = {r.id: r.n for r in pairs.select("id", fingerprint.likeness(F.col("a"), F.col("b")).alias("n")).collect()}
    assert near[1] == 1 and 0.9 < near[3] < 1 and near[4] == 0


def test_half_of_a_text_without_sentence_ends_is_recognised(spark):
    words = lambda seed: " ".join(hashlib.md5(f"{seed}{i}".encode()).hexdigest()[: 3 + i % 7] for i in range(200))
    chinese = lambda seed: "".join(chr(0x4E00 + int(hashlib.md5(f"{seed}{i}".encode()).hexdigest(), 16) % 5000) for i in range(600))
    rows = [(f(1) + f(2), f(1) + f(3), f(2) + f(1), f(4)) for f in (words, chinese)]
    table = spark.createDataFrame(rows, "a string, b string, c string, d string")
    for name in "abcd":
        table = fingerprint.add_fingerprint(table, name, f"_{name}")
    near = table.select(*(fingerprint.likeness(F.col("_a"), F.col(f"_{x}")).alias(x) for x in "bcd")).collect()
    assert all(0.4 < r.b < 0.6 and r.c > 0.8 and r.d == 0 for r in near)


def test_edits_are_located(spark):
    """Against plain Python: paragraphs end with a line feed, and pieces here with a sentence."""
    lines = [[f"Line {i} has part {j}. " for j in range(i % 4 + 1)] for i in range(120)]
    join = lambda parts: "".join("".join(line) + "\n" for line in parts)
    edits = {0: lines, 1: [*lines[:50], ["Quite new. ", "Also new. "], *lines[50:]], 2: lines[:30] + lines[31:], 3: [*lines[:77], [lines[77][0], "Changed. "], *lines[78:]], 4: [["x"]]}
    table = spark.createDataFrame([(k, join(lines), join(parts)) for k, parts in edits.items()], "k int, old string, new string")
    both = fingerprint.add_fingerprint(fingerprint.add_fingerprint(table, "old", "a"), "new", "b")
    found = {r.k: sorted(map(tuple, r.d)) for r in both.select("k", fingerprint.differences(F.col("a"), F.col("b")).alias("d")).collect()}
    known = {part for line in lines for part in line}
    want = {k: [(i, j) for i, line in enumerate(parts) for j, part in enumerate(line) if part not in known] for k, parts in edits.items()}
    assert want[1] == [(50, 0), (50, 1)] and want[3] == [(77, 1)] and found == want


def test_licences_match_in_any_spelling(spark):
    known = spark.createDataFrame([("a", "Use this Licence, as-is."), ("b", "use this license as is"), ("c", "Other terms"), ("d", None)], "license_id string, license_text string")
    texts = ["Copyright (c) 2020 Somebody\n\nUSE this license\n  (as is)!", "use this license as is, please", "© X\nother   TERMS", None, "", "Copyright 2020 A"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, license_ids string")
    found = {r.id: r.license_ids for r in licenses.match_licenses(docs, known).collect()}
    assert found == {0: ["a", "b"], 1: None, 2: ["c"], 3: None, 4: None, 5: None}


def test_notices_go_and_terms_stay_whatever_the_line_breaks(spark):
    folder = Path(licenses.__file__).parent / "license_texts"
    rows = []
    for name in ("Apache-2.0", "MIT", "BSD-3-Clause", "GPL-3.0", "GPL-2.0"):
        text = "Copyright (c) 2020 Some Body\n\n" + (folder / f"{name}.txt").read_text()
        words = text.split()
        lines = [text, " ".join(words), text.replace("(c) You must", "\n(c) You must").replace("copyright license to", "\ncopyright license to")]
        rows += [(name, x.replace("[yyyy] [name of copyright owner]", "2021 Any One")) for x in lines]
        notice, _, terms = text.partition("\n\n")
        rows.append((name, notice + "\n" + "\n".join(textwrap.wrap(terms, 50)) if name in ("MIT", "BSD-3-Clause") else text))
    found = spark.createDataFrame(rows, "name string, text string").select("name", licenses.digest(F.col("text")).alias("d"), licenses.canonical(F.col("text")).alias("c")).collect()
    assert {r.name: len({x.d for x in found if x.name == r.name}) for r in found} == dict.fromkeys(dict(rows), 1)
    apache = found[0].c
    assert "c you must retain in the source form" in apache and "copyright license to reproduce" in apache


def test_whole_licences_and_single_lines_are_found(spark):
    folder = Path(licenses.__file__).parent / "license_texts"
    texts = {f.stem: f.read_text() for f in folder.glob("*.txt")}
    rows = [([name], text) for name, text in texts.items()]
    rows += [(["MIT"], "MIT License\n\nCopyright (c) 2020 A. Body\n\n" + texts["MIT"]), (["line"], "Some text.\nUse it  under the X Licence!\nMore text."), (None, "Use it")]
    rows += [(["line", "par"], "Intro.\n\nDo what\nyou like.\n\nUse it under the X license"), (None, None)]
    known = licenses.common_licenses(spark).union(spark.createDataFrame([("line", "Use it under the X license."), ("par", "Do what you like."), ("none", "")], "a string, b string"))
    found = licenses.match_licenses(spark.createDataFrame(rows, "want array<string>, text string"), known).collect()
    assert len(found) == len(rows) and [r.license_ids for r in found] == [r.want for r in found]
    nothing = licenses.match_licenses(spark.createDataFrame(rows, "want array<string>, text string"), known.where("license_id = 'x'"))
    assert nothing.where("license_ids is null").count() == len(rows)


def test_licence_lookup_keeps_every_row_in_both_joins(spark, monkeypatch):
    """Repeated rows, repeated ids, clashing names and a very long text, with known digests broadcast and shuffled."""
    known = spark.createDataFrame([("a", "Use it freely."), ("b", "Keep this note.")], "license_id string, license_text string")
    long_text = "filler words go on\n" * 50_000 + "KEEP this note"
    rows = [(1, "use it freely", "x"), (1, "use it freely", "x"), (1, "Use it\nfreely", "x"), (1, "other", "x"), (None, long_text, None), (2, None, "y"), (2, "keep this note\nuse it freely", "y")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, _digest string")
    want = sorted([(1, "x", ["a"])] * 3 + [(1, "x", None), (None, None, ["b"]), (2, "y", None), (2, "y", ["a", "b"])], key=repr)
    for bound in (licenses.BROADCAST_DIGESTS, 0):
        monkeypatch.setattr(licenses, "BROADCAST_DIGESTS", bound)
        found = licenses.match_licenses(docs, known)
        assert found.columns == ["doc_id", "_digest", "license_digest", "license_ids"]
        assert sorted([(r.doc_id, r[1], r.license_ids) for r in found.collect()], key=repr) == want
        assert licenses.match_licenses(docs.limit(0), known).count() == 0


def test_hosts_of_urls(spark):
    urls = {"http://[2001:db8::1]:80/x": "[2001:db8::1]", "https://u:p@[::1]": "[::1]", "//A.example.:8/": "a.example", "mailto:x": "", "http://[2001:db8::2]/": "[2001:db8::2]"}
    found = spark.createDataFrame([(u,) for u in urls], "url string").select("url", url_filter.host(F.col("url")).alias("h")).collect()
    assert {r.url: r.h for r in found} == urls


def test_captures_are_judged_by_the_list_of_their_day(spark):
    day = lambda d: date(2025, 1, d)
    entries = [("Bad.example", "spam", day(5), True), ("bad.example", "spam", day(7), True), ("bad.example", "spam", day(10), False), ("bad.example", "spam", day(20), True)]
    entries += [("sub.fine.example", "ads", day(1), True), (None, "ads", day(1), True), ("fine.example", "ads", day(1), False)]
    lists = spark.createDataFrame(entries, "domain string, category string, changed_at date, listed boolean")
    spans = [(r.valid_from.day, r.valid_to and r.valid_to.day) for r in url_filter.validity_intervals(lists).where("domain = 'bad.example'").collect()]
    assert sorted(spans) == [(5, 10), (20, None)]
    pages = [("http://www.BAD.example:80/x", day(4)), ("//bad.example", day(5)), ("https://u:p@bad.example./", day(9)), ("http://bad.example/", day(10)), ("http://bad.example?q", day(25))]
    pages += [("http://fine.example/bad.example", day(5)), ("http://a.sub.fine.example", day(5)), (None, day(5)), ("http://bad.example", None), ("notbad.example", day(6))]
    captures = spark.createDataFrame([(i, *p, "x") for i, p in enumerate(pages)], "id int, url string, fetched_at date, host string")
    found = {r.id: r.blocked_by for r in url_filter.judge(captures, lists).collect()}
    blocked = {1: ["spam:bad.example"], 2: ["spam:bad.example"], 4: ["spam:bad.example"], 6: ["ads:sub.fine.example"]}
    assert found == {i: blocked.get(i, []) for i in range(len(pages))}
