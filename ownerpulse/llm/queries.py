"""Jobs of (spark, tables_dir) over the corpus tables ``documents``, ``pages`` and ``embeddings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownerpulse.llm import bpe, language, mixing, near_duplicates, neighbours, secret_scan, simhash, wrappers


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones; ``held_out`` marks the other third."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.fit(docs.where(~held_out), key="doc_id")
    found = language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "bits_per_byte")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from every document when sources are mixed to their target weights."""
    return mixing.mix(_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "times")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of what they decode to."""
    ranks = bpe.read_ranks()
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = bpe.decode(bpe.encode(docs, ranks), ranks)
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def found_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, the digest of the pattern spans, and all spans."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secret_scan.scan(docs, bpe.read_ranks())
    spans = F.col("secrets")
    kinds = F.transform(spans, lambda s: s["kind"])
    of_kind = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in secret_scan.KINDS[:3]]
    base = secret_scan.spans_text(F.filter(spans, lambda s: s["kind"] != "random"))
    return found.select("doc_id", *of_kind, F.sha2(base.cast("binary"), 256).alias("base_sha256"), secret_scan.spans_text(spans).alias("spans"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one, by inner product."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.search(neighbours.build_index(vectors), vectors.where("vec_id % 20 = 0"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles with another of the group."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), width=3, percent=90)


def near_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in four bits at most."""
    return simhash.near_fingerprints(_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = wrappers.extract(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
