"""Prepare a corpus for training: from raw documents to token ids.

``run`` applies the stages in order; each reads the stored result of the one before.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ownerpulse.functions.ranking import stable_copy
from ownerpulse.llm import bpe, language, mixing, secret_scan
from ownerpulse.llm.near_duplicates import near_duplicates, sized_side
from ownerpulse.sources.sinks import output_path, write_parquet


def _apart(docs: DataFrame) -> DataFrame:
    """The columns under names that no operator adds, and ``_text`` with the text."""
    return docs.select(*[F.col(f"`{c}`").alias(f"in_{c}") for c in docs.columns], F.col("text").alias("_text"))


def _back(changed: dict[str, Column], docs: DataFrame) -> list[Column]:
    """The columns of ``docs`` from a result of ``_apart``; those in ``changed`` are replaced."""
    return [changed.get(c, F.col(f"`in_{c}`")).alias(c) for c in docs.columns]


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a learned language and fill in missing languages.

    Rejected are documents without letters and those for which no language's
    code is shorter than the raw bytes.  Without any labelled document there is
    nothing to learn and all that have letters stay.
    """
    model = language.fit(docs, key="doc_id")
    if model is None:
        return docs.where(language.has_letter(F.col("text")))
    found = language.identify(_apart(docs), model, "_text")
    kept = found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("bits_per_byte") < 8))
    return kept.select(_back({"lang": F.coalesce("in_lang", "lang_pred")}, docs))


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Add ``_row``, the file and position of a stored row; rows that aren't stored in Parquet files are written first.

    Ids may be missing or repeated, and a row's place in a file is the same whenever it is read.
    """
    try:
        return docs.withColumn("_row", F.concat_ws("-", F.md5("_metadata.file_path"), "_metadata.row_index"))
    except AnalysisException:
        path = output_path(spark, f"corpus/{uuid.uuid4().hex}/numbered")
        write_parquet(docs, path)
        return _numbered(spark, spark.read.parquet(path))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that of the smallest id."""
    numbered = _numbered(spark, docs)
    groups = near_duplicates(numbered, key="_row").select("_row", "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "_row")
    rows = stable_copy(numbered.select("_row", "doc_id").join(groups, "_row").select("_row", "component_id", order.alias("order")))
    first = rows.groupBy("component_id").agg(F.min("order").alias("first"))
    others = rows.join(first.select("component_id", F.col("first._row").alias("_first")), "component_id").where("_row <> _first").select("_row")
    return numbered.join(sized_side(stable_copy(others)), "_row", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; all documents stay."""
    scanned = secret_scan.scan(_apart(docs), bpe.read_ranks(), "_text")
    changed = F.col("clean_text").isNotNull()
    n_chars = F.when(changed, F.length("clean_text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("in_n_chars"))
    return scanned.select(_back({"n_chars": n_chars, "text": F.coalesce("clean_text", "in_text")}, docs))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring sources to their target weights: a document appears as often as the mix takes it.

    A row is known by a hash of its id, source and text, so missing or repeated ids lose none.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "source", "text"))
    times = mixing.mix(keyed, key="_row").groupBy("_row").agg(F.max("times").cast("int").alias("_times")).where("_times > 0")
    return keyed.join(times, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode(docs.select("doc_id", "lang", "source", "text"), bpe.read_ranks()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language identification", known_language),
    ("near duplicates", without_near_duplicates),
    ("secret scan", without_secrets),
    ("source mixing", mixed_sources),
    ("token encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each run stores its stages in a folder of its own."""
    folder = output_path(spark, f"corpus/{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}_{name.replace(' ', '_')}"
        write_parquet(stage(spark, docs, sf_dir), path)
        docs = spark.read.parquet(path)
    return docs
