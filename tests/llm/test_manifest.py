import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ownerpulse.llm import manifest, running


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _tree(digests):
    """Root of the digests, and the siblings of each of them, by plain recursion."""
    if len(digests) == 1:
        return digests[0], [[]]
    runs = [digests[i : i + 16] for i in range(0, len(digests), 16)]
    root, above = _tree([_h(*run) for run in runs])
    return root, [[*run[:i], *run[i + 1 :], *above[r]] for r, run in enumerate(runs) for i in range(len(run))]


def _manifest(rows):
    """leaf, subroot, root and digest of the proof by (id, source, text); rows of equal id stand in the order of their leaves."""
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, _h(*map(_field, row)), row))
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_tree([x[2] for x in sorted(by_source[s])]) for s in sources]
    root, above = _tree([t[0] for t in trees])
    return sorted(
        (repr(x[3]), x[2], subroot, root, _h(*siblings, *top))
        for s, (subroot, proofs), top in zip(sources, trees, above)
        for x, siblings in zip(sorted(by_source[s]), proofs)
    )


def _rows(kind):
    pick = random.Random(5)
    if kind == "many sources":
        return [(i, f"s{i % 37}" if i % 37 else None, "é" * (i % 5)) for i in range(400)]
    if kind == "hot source":
        return [(i * i * 7919 - 10**6, "a" if i % 10 else "b", str(i)) for i in range(700)]
    if kind == "one row":
        return [(3, "x", None)]
    ids = [None, None, 4, 4, 4, 63, 64, -(2**63) + 1, 2**63 - 1, *range(66, 90), 70, 70]
    return [(i, pick.choice("ab"), pick.choice(["x", "y", None, ""])) for i in ids * 2]


@pytest.mark.parametrize("kind", ["many sources", "hot source", "one row", "repeated ids"])
def test_equals_plain_recursion(spark, monkeypatch, kind):
    monkeypatch.setattr(running, "_BITS", 3)  # so that the directory has several levels
    rows = _rows(kind)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, text string, leaf string")
    found = manifest.manifest(docs, ["doc_id", "source", "text"], kept=["source", "text"])
    checked = found.withColumn("folded", manifest.folded(F.col("leaf"), F.col("proof"))).withColumn("proof", manifest.proof_digest(F.col("proof"))).collect()
    assert sorted((repr((r.doc_id, r.source, r.text)), r.leaf, r.subroot, r.root, r.proof) for r in checked) == _manifest(rows)
    assert all(r.folded == r.root for r in checked)


def test_a_changed_row_does_not_fold_to_the_root(spark):
    docs = spark.createDataFrame([(i, "s", f"Text {i}") for i in range(40)], "doc_id long, source string, text string")
    docs = docs.withColumn("changed", manifest.row_digest(F.col("doc_id"), F.lower("text")))
    found = manifest.manifest(docs, ["doc_id", "text"], kept=["changed"])
    assert found.where(manifest.folded(F.col("changed"), F.col("proof")) == F.col("root")).count() == 0


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert manifest.manifest(docs, ["doc_id", "text"]).count() == 0
