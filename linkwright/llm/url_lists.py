"""URL filtering against dated block lists, as they stood when each page was fetched.

List entries are dated events: from a moment on, a list blocks a pattern or
allows it again.  The events of one list and pattern become intervals that do
not overlap, each lasting until the next event.  A capture is compared with the
entries active at its fetch time: its URL is spelled out as the patterns that
would cover it, and an equi-join on the pattern, with the interval as condition,
finds at most one entry per list and pattern.

Patterns are a host (``example.com`` covers its subdomains too) or a host with a
path prefix (``example.com/ads``, whole path segments).  Scheme, port, user,
query, fragment, letter case, ``www.`` and a trailing slash don't matter.

Captures without a readable host or fetch time match nothing.  Events without
list, pattern or date are ignored; of events at the same moment, blocking wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK, ALLOW = "block", "allow"


def host_and_path(url: Column) -> tuple[Column, Column]:
    bare = F.regexp_replace(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://|[?#].*$", "")
    host = F.regexp_replace(F.regexp_extract(bare, r"^([^/]*)", 1), r"^.*@|:\d*$|\.$", "")
    return F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(F.regexp_extract(bare, r"^[^/]*(/.*)$", 1), "/+$", "")


def covering_patterns(url: Column) -> Column:
    """Every pattern that covers a URL: its host and parent domains, and its host with each path prefix."""
    host, path = host_and_path(url)
    labels, steps = F.split(host, r"\."), F.split(path, "/")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.concat(host, F.array_join(F.slice(steps, 1, i), "/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths)))


def intervals(events: DataFrame) -> DataFrame:
    """Blocking intervals (list, pattern, valid_from, valid_to) of dated events (list, pattern, action, at).

    Each pattern's events are few, as a list changes its mind about it rarely; the
    window needs no more than one pattern's events together.
    """
    host, path = host_and_path(F.col("pattern"))
    known = F.col("list").isNotNull() & F.col("at").isNotNull() & (F.col("pattern") != "")
    changes = (events.select("list", F.concat(host, path).alias("pattern"), "at", (F.col("action") == BLOCK).alias("blocks"))
               .where(known).groupBy("list", "pattern", "at").agg(F.max("blocks").alias("blocks")))
    following = F.lead("at").over(Window.partitionBy("list", "pattern").orderBy("at"))
    return (changes.select("list", "pattern", "blocks", F.col("at").alias("valid_from"), following.alias("valid_to"))
            .where("blocks").drop("blocks"))


def filter_captures(captures: DataFrame, events: DataFrame, id_col: str = "page_id", url_col: str = "url",
                    time_col: str = "fetched_at") -> DataFrame:
    """One row per row of ``captures``: id, url, fetch time, whether it was
    blocked then, and the lists that blocked it."""
    rows = captures.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(time_col).alias("fetched_at"))
    asked = rows.where(F.col("fetched_at").isNotNull()).distinct().select(
        "page_id", "url", "fetched_at", F.explode(covering_patterns(F.col("url"))).alias("pattern"))
    entries = intervals(events)
    active = (asked["pattern"] == entries["pattern"]) & (F.col("fetched_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    hits = (asked.join(entries, active).groupBy("page_id", "url", "fetched_at").agg(F.sort_array(F.collect_set("list")).alias("lists"))
            .select(F.col("page_id").alias("_id"), F.col("url").alias("_url"), F.col("fetched_at").alias("_at"), "lists"))
    same = F.col("page_id").eqNullSafe(F.col("_id")) & (F.col("url") == F.col("_url")) & (F.col("fetched_at") == F.col("_at"))
    return rows.join(hits, same, "left").select(
        "page_id", "url", "fetched_at", F.col("lists").isNotNull().alias("blocked"),
        F.coalesce("lists", F.array().cast("array<string>")).alias("lists"))
