"""Fingerprints of documents as Merkle trees.

A text is cut, without losing a character, into paragraphs (lines) and those
into sentences.  Long sentences, and texts without sentence ends, are cut into
pieces where their bytes say so, in any script.  Paragraphs form sections that end
where a paragraph's own digest says so, so an inserted paragraph changes one
section and not all after it.  The root hashes the sections, which hash their
paragraphs, which hash their pieces: equal roots mean equal texts, and branches
that differ show where two versions part.

A fingerprint reads ``root=section[paragraph.piece.piece ...] section[...]``
with 64 hexadecimal digits for the root and twelve for every other node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DIGITS = 12
_SECTION_ENDS = ["0", "1", "2", "3"]  # last digits of a paragraph's digest that end a section: one in four

#: A piece of a sentence in hexadecimal digits: 26 bytes or more up to two bytes with certain last digits, 200 at most.
_PIECE = r"(?:..){24,198}?.[0-3].[7-9]|(?:..){1,200}|^$"


def _node(x: Column) -> Column:
    return F.substring(F.md5(x.cast("binary")), 1, _DIGITS)


def _pieces(sentence: Column) -> Column:
    return F.regexp_extract_all(F.hex(sentence.cast("binary")), F.lit(_PIECE), F.lit(0))


def add_fingerprint(df: DataFrame, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of a text; null counts as empty.

    Each level is a column of its own, so that it is computed once.
    """
    paragraphs = F.split(F.coalesce(text_col, F.lit("")), r"(?<=\n)")
    sentences = F.transform(paragraphs, lambda p: F.array_join(F.transform(F.flatten(F.transform(F.split(p, r"(?<=[.!?]\s)"), _pieces)), _node), "."))
    named = F.transform(F.col("_sentences"), lambda s: F.concat_ws(".", _node(s), s))
    ended = F.transform(F.col("_paragraphs"), lambda p: F.concat(p, F.when(F.substring(p, _DIGITS, 1).isin(_SECTION_ENDS), "|").otherwise(" ")))
    sections = F.transform(F.split(F.rtrim(F.array_join(ended, ""), F.lit("| ")), r"\|"), lambda s: F.concat(_node(s), F.lit("["), s, F.lit("]")))
    root = F.sha2(F.array_join(F.transform("_sections", lambda s: F.substring(s, 1, _DIGITS)), "").cast("binary"), 256)
    return (
        df.withColumn("_sentences", sentences)
        .withColumn("_paragraphs", named)
        .withColumn("_sections", sections)
        .withColumn(name, F.concat(root, F.lit("="), F.array_join("_sections", " ")))
        .drop("_sentences", "_paragraphs", "_sections")
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of pieces that two fingerprints have in common, 0 to 1; 1 for equal roots.

    Common pieces over the pieces of the longer one, each counted once.
    """

    def pieces(fingerprint: Column) -> Column:
        return F.array_distinct(F.regexp_extract_all(fingerprint, F.lit(r"\.([0-9a-f]+)"), 1))

    sizes = F.transform(
        F.array(F.struct(pieces(a).alias("x"), pieces(b).alias("y"))),
        lambda s: F.size(F.array_intersect(s["x"], s["y"])) / F.greatest(F.size(s["x"]), F.size(s["y"])),
    )
    return F.when(F.substring(a, 1, 64) == F.substring(b, 1, 64), 1.0).otherwise(sizes[0]).cast("double")


def _paragraphs_of(fingerprint: Column) -> Column:
    """Paragraphs in order, each with the digest of its section and with its own digest before those of its pieces."""
    sections = F.regexp_extract_all(fingerprint, F.lit(r"[0-9a-f]+\[[^\]]*\]"), 0)

    def members(section: Column) -> Column:
        inside = F.substring_index(F.substring_index(section, "[", -1), "]", 1)
        return F.transform(F.split(inside, " "), lambda p: F.struct(F.substring(section, 1, _DIGITS).alias("section"), F.split(p, r"\.").alias("nodes")))

    return F.flatten(F.transform(sections, members))


def differences(old: Column, new: Column) -> Column:
    """Where a text was edited: the ``paragraph`` and ``piece`` (from 0) of each piece of ``new`` that ``old`` lacks.

    Both trees are walked from the root: a section, then a paragraph, whose digest
    the other tree has too isn't entered.  Equal texts give an empty array, and so
    does a text from which something was only removed or in which parts only changed places.
    """

    def walked(trees: Column) -> Column:
        before = trees["old"]
        sections, paragraphs = F.transform(before, lambda p: p["section"]), F.transform(before, lambda p: p["nodes"][0])
        pieces = F.flatten(F.transform(before, lambda p: F.slice(p["nodes"], 2, 2**31 - 2)))
        numbered = F.transform(trees["new"], lambda p, i: F.struct(i.alias("at"), p.alias("p")))
        changed = F.filter(numbered, lambda n: ~F.array_contains(sections, n["p"]["section"]) & ~F.array_contains(paragraphs, n["p"]["nodes"][0]))
        places = F.transform(
            changed,
            lambda n: F.transform(n["p"]["nodes"], lambda x, i: F.when((i > 0) & ~F.array_contains(pieces, x), F.struct(n["at"].alias("paragraph"), (i - 1).alias("piece")))),
        )
        return F.filter(F.flatten(places), lambda x: x.isNotNull())

    nothing = F.array().cast("array<struct<paragraph:int,piece:int>>")
    trees = F.array(F.struct(_paragraphs_of(old).alias("old"), _paragraphs_of(new).alias("new")))
    return F.when(F.substring(old, 1, 64) == F.substring(new, 1, 64), nothing).otherwise(F.transform(trees, walked)[0])
