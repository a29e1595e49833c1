"""Recognise licences by the digest of their canonical text.

Copies of a licence differ in case, punctuation, line breaks, copyright holders
and a few spellings.  Both the known licences and the texts are brought to one
canonical form.  A text's own digest and those of its paragraphs and lines are
looked up among the digests of the known licences.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that count as the same word, each with the form it is brought to.
EQUIVALENT = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "copyright holder": "copyright owner",
    "copyright holders": "copyright owners",
    "authorisation": "authorization",
    "authorised": "authorized",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "organisation": "organization",
    "per cent": "percent",
    "while": "whilst",
    "wilful": "willful",
    "http": "https",
}


#: How licence terms start; on one line with a copyright notice, the notice ends there.
_TERMS = (
    r"permission (?:is|to)\b|redistribution and\b|licensed under\b|released under\b|everyone is\b|all rights reserved"
    r"|(?:this|the) (?:program|library|software|work|file|document|source)\b|\S+ comes with\b"
    r"|(?:the )?(?:apache|mit|isc|mozilla public|gnu (?:lesser |library )?general public) license\b"
)
_YEAR = r"[\[<{]?(?:(?:19|20)\d\d|yyyy|year)\b"
#: A copyright mark with a sign, a year or, at the start of a line, a name; up to the terms or the end of a short line.
#: The Free Software Foundation's notices go on with its address.
_NOTICE = (
    rf"(?im)(?:\bcopyright\s*(?:\(c\)|©)|(?:\bcopyright|\(c\)|©)[\s:,]*{_YEAR}|©"
    r"|^[^\p{L}\n]*(?-i:Copyright:? (?:by )?(?!Licen|Holder|Owner|Notice|Law|Act\b|Statement|Interest)\p{Lu}))"
    rf"(?:[^\n]*?(?:\n[ \t]*\d+ (?:franklin|temple)\b[^\n]*?)?(?=\s*(?:{_TERMS}))|[^\n]{{0,200}}$|)|\ball rights reserved\b"
)


def _words(text: Column) -> Column:
    """Lower-case words of a text without copyright notices, with its line breaks; empty for null."""
    return F.regexp_replace(F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), _NOTICE, " ")), r"[^\p{L}\p{N}\n]+", " ")


def _spelled(words: Column) -> Column:
    """The words joined by one space, in the spelling that stands for all."""
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(words, r"[ \n]+", " ")), F.lit(" "))
    for spelling, form in EQUIVALENT.items():
        words = F.replace(words, F.lit(f" {spelling} "), F.lit(f" {form} "))
    return F.trim(words)


def canonical(text: Column) -> Column:
    """Lower-case words of a text, joined by one space, without copyright notices; empty for null."""
    return _spelled(_words(text))


def _hashed(words: Column) -> Column:
    return F.when(words != "", F.sha2(words.cast("binary"), 256))


def digest(text: Column) -> Column:
    """Digest of the canonical text; null when nothing of the text remains."""
    return _hashed(canonical(text))


#: Titles that copies of a licence have or lack before its terms.
_TITLES = {
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The 3-Clause BSD License"],
    "ISC": ["ISC License", "The ISC License"],
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
}
_END = "END OF TERMS AND CONDITIONS"


def common_licenses(spark: SparkSession) -> DataFrame:
    """Complete texts of common licences: ``license_id`` and ``license_text``, a row for each usual form.

    Forms differ in their title, in numbered clauses and in the advice on how to apply a licence.
    """
    rows = []
    for file in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        text = file.read_text()
        forms = [text]
        if file.stem in _TITLES:
            forms.append(re.sub(r"(?m)^\d\. ", "", text))
            forms += [f"{title}\n\n{form}" for title in _TITLES[file.stem] for form in forms]
        elif _END in text:
            terms = text.partition(_END)[0]
            forms += [terms, terms + _END]
        rows += [(file.stem, form) for form in dict.fromkeys(forms)]
    return spark.createDataFrame(rows, "license_id string, license_text string")


#: Known licences are copied to every executor up to this number of digests (about 100 MB); beyond it, digests are shuffled.
BROADCAST_DIGESTS = 500_000


def _by_digest(known: DataFrame) -> DataFrame:
    """Licences of every known digest, marked for broadcast when they are few."""
    ids = (
        known.select("license_id", digest(F.col("license_text")).alias("_digest"))
        .where(F.col("_digest").isNotNull())
        .groupBy("_digest")
        .agg(F.collect_set("license_id").alias("_ids"))
    )
    few = ids.limit(BROADCAST_DIGESTS + 1).count() <= BROADCAST_DIGESTS
    return F.broadcast(ids) if few else ids


def match_licenses(documents: DataFrame, known: DataFrame, text_col: str = "text") -> DataFrame:
    """For every row, ``license_digest`` of the whole text and ``license_ids``, the known licences that the text, a paragraph or a line of it is a copy of.

    ``known`` has ``license_id`` and ``license_text``.  All licences found are
    named once, in order.  ``license_ids`` is null where nothing matches and for
    null or empty texts; columns of these names in the input are replaced.  Rows keep
    their other columns but not the text, and repeated rows stay repeated.

    Digests of texts and their parts meet those of known licences in a hash join.
    Only digests that match go on to be gathered by row, so texts are never moved.
    """
    kept = [c for c in documents.columns if c not in (text_col, "license_digest", "license_ids")]
    words = F.col("_words")
    parts = F.array_distinct(F.concat(F.split(words, r"\n *\n[ \n]*"), F.split(words, r"\n")))
    digests = F.transform("_parts", lambda part: F.sha2(_spelled(part).cast("binary"), 256))
    rows = (
        documents.select(F.struct(*kept).alias("_row"), F.xxhash64(text_col).alias("_text"), _words(F.col(text_col)).alias("_words"))
        .withColumn("license_digest", _hashed(_spelled(words)))
        .withColumn("_parts", parts)
    )
    # The whole text comes first and stands for its row, whether it matches or not.
    looked_up = rows.select("_row", "_text", "license_digest", F.posexplode(F.concat(F.array("license_digest"), digests)).alias("_place", "_digest"))
    found = looked_up.join(_by_digest(known), "_digest", "left").where("_place = 0 or _ids is not null")
    ids = F.array_sort(F.array_distinct(F.flatten(F.collect_set("_ids"))))
    per_row = found.groupBy("_row", "_text", "license_digest").agg(ids.alias("_found"), F.count_if(F.col("_place") == 0).cast("int").alias("_times"))
    repeated = per_row.withColumn("_time", F.explode(F.sequence(F.lit(1), "_times")))
    return repeated.select("_row.*", "license_digest", F.when(F.size("_found") > 0, F.col("_found")).alias("license_ids"))
