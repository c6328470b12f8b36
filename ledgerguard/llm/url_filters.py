"""URL blocklists as they stood when each page was fetched.

A list is a history: hosts are added and removed at given times.  Each entry's
events become validity intervals, and a capture is tested against those that
hold at its fetch time, for its own host and every domain above it.

Captures are first reduced to distinct hosts and times, so a host that holds a
third of all captures does not weigh more than its number of fetch times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(events: DataFrame) -> DataFrame:
    """Turn list events (host, action, at) into intervals: host, since, until (excluded; null: still listed).

    ``action`` is add or remove; others and rows with nulls are left out.  Of
    events of a host at one time, remove wins.  Repeated adds continue an interval.
    """
    known = events.where("host is not null and at is not null and action in ('add', 'remove')")
    known = known.groupBy(F.lower("host").alias("host"), "at").agg(F.max("action").alias("action"))
    order = Window.partitionBy("host").orderBy("at")
    changes = known.withColumn("before", F.lag("action").over(order)).where("action <> coalesce(before, 'remove')")
    return changes.withColumn("until", F.lead("at").over(order)).where("action = 'add'").select("host", F.col("at").alias("since"), "until")


def host_of(url):
    """Host of a URL in small letters, without user, port or a final dot; null if it has none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1))
    return F.nullif(F.regexp_replace(host, r"\.$", ""), F.lit(""))


def filter_urls(captures: DataFrame, events: DataFrame) -> DataFrame:
    """Decide for each capture whether a list entry was active when it was fetched.

    ``captures`` has page_id, url and fetched_at.  Returns page_id, url,
    fetched_at, matched (the most specific active entry or null) and blocked.
    Captures without a host or a time match nothing.
    """
    captures = captures.select("page_id", "url", "fetched_at", host_of(F.col("url")).alias("host"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat_ws(".", F.slice(labels, n, F.size(labels))))
    asked = captures.where("host is not null and fetched_at is not null").select("host", "fetched_at").distinct()
    asked = asked.select("host", "fetched_at", F.explode(domains).alias("domain"))
    intervals = validity_intervals(events).withColumnRenamed("host", "domain")
    active = asked.join(intervals, "domain").where("since <= fetched_at and (until is null or fetched_at < until)")
    matched = active.groupBy("host", "fetched_at").agg(F.max(F.struct(F.length("domain").alias("n"), "domain")).alias("m"))
    matched = matched.select("host", "fetched_at", F.col("m.domain").alias("matched"))
    return captures.join(matched, ["host", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", "matched", F.col("matched").isNotNull().alias("blocked"))
