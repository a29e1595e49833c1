"""Filter captured URLs by lists that change over time.

List entries are dated: a domain is added to a category and later removed.
The entries become intervals of validity, and every capture is judged by the
entries that were active when it was fetched, not by today's list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host(url: Column) -> Column:
    """Lower-case host of a URL without user, port and final dot, an IPv6 address in brackets; empty when there is none."""
    authority = F.regexp_extract(F.coalesce(url, F.lit("")), r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]/?#\s]*\]|[^/?#:\s]*)", 1)
    return F.rtrim(F.lower(authority), F.lit("."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated entries into ``domain``, ``category``, ``valid_from``, ``valid_to`` (exclusive; null while active).

    ``entries`` has ``domain``, ``category``, ``changed_at`` and ``listed``
    (true for added, false for removed).  Repeated entries of the same state
    change nothing; of contradicting entries of one instant, the addition holds.
    Entries with a null in any column are ignored.
    """
    clean = entries.dropna(subset=["domain", "category", "changed_at", "listed"]).groupBy(F.rtrim(F.lower("domain"), F.lit(".")).alias("domain"), "category", "changed_at").agg(F.max("listed").alias("listed"))
    in_time = Window.partitionBy("domain", "category").orderBy("changed_at")
    turns = clean.withColumn("_was", F.lag("listed", 1, False).over(in_time)).where("listed <> _was")
    return (
        turns.withColumn("valid_to", F.lead("changed_at").over(in_time))
        .where("listed")
        .select("domain", "category", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def judge(captures: DataFrame, entries: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """Add ``host``, ``blocked`` and ``blocked_by`` (sorted ``category:domain``) to every capture.

    A capture is blocked when its host or a parent domain was listed at fetch
    time.  A host's intervals are gathered once into one array, so that a host
    with many captures meets a single row and no pairs arise.  A capture without
    host or time is not blocked; columns of the new names are replaced.
    """
    spans = (
        validity_intervals(entries)
        .groupBy("domain")
        .agg(F.collect_list(F.struct("category", "valid_from", "valid_to")).alias("spans"))
    )
    named = captures.drop("host", "blocked", "blocked_by").withColumn("host", host(F.col(url_col)))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = named.where("host <> ''").select("host").distinct()
    of_host = (
        hosts.select("host", F.explode(parents).alias("domain"))
        .join(spans, "domain")
        .select("host", "domain", F.explode("spans").alias("s"))
        .groupBy("host")
        .agg(F.collect_list(F.struct("domain", "s.category", "s.valid_from", "s.valid_to")).alias("_spans"))
    )
    then = F.col(time_col)
    active = F.filter("_spans", lambda s: (s["valid_from"] <= then) & (s["valid_to"].isNull() | (then < s["valid_to"])))
    by = F.array_sort(F.transform(F.coalesce(active, F.array()), lambda s: F.concat_ws(":", s["category"], s["domain"])))
    return named.join(of_host, "host", "left").withColumn("blocked_by", by).withColumn("blocked", F.size("blocked_by") > 0).drop("_spans")
