"""Filtering captures by the URL lists that were in force when each was fetched.

Lists change: a host or path prefix is added on one day and removed on another. Dated entries
become validity intervals, and every capture is held against the intervals that contain its fetch time. All of it is
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def listing_intervals(entries: DataFrame) -> DataFrame:
    """(pattern, intervals) from dated entries (pattern, list, action, changed_at), action ``add`` or ``remove``.

    ``intervals`` has (list, since, until) per stretch of time in which the pattern is listed, ends exclusive and null if still listed.
    A pattern is a host, which covers its subdomains, or a host with a path prefix that ends at a slash. Of entries at one time
    ``remove`` wins; adding twice or removing what isn't listed changes nothing; entries with nulls or other actions are ignored.
    """
    pattern = F.regexp_replace(F.lower(F.trim("pattern")), "^[a-z]+://|/+$", "")
    changes = (entries.select(pattern.alias("pattern"), "list", "changed_at", (F.col("action") == "add").alias("listed"))
               .filter(entries["action"].isin("add", "remove")).dropna()
               .groupBy("pattern", "list", "changed_at").agg(F.min("listed").alias("listed")))
    in_time = Window.partitionBy("pattern", "list").orderBy("changed_at")
    switches = (changes.withColumn("before", F.coalesce(F.lag("listed").over(in_time), F.lit(False)))
                .filter("listed != before"))
    stretches = switches.withColumn("until", F.lead("changed_at").over(in_time)).filter("listed")
    return stretches.groupBy("pattern").agg(F.array_sort(F.collect_list(
        F.struct("list", F.col("changed_at").alias("since"), "until"))).alias("intervals"))


def url_patterns(url: Column) -> Column:
    """All patterns that cover a URL: its host and parent domains, and its host with each folder of the path.

    None for a null URL or one without a host.
    """
    address = F.regexp_replace(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://|[?#].*$", "")
    host = F.regexp_replace(F.regexp_extract(address, "^[^/]*", 0), r"^[^@]*@|:[0-9]*$|\.$", "")
    labels, folders = F.split(host, r"\."), F.split(F.regexp_replace(address, "^[^/]*/?|/+$", ""), "/")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    paths = F.transform(F.sequence(F.lit(1), F.size(folders)),
                        lambda k: F.concat(host, F.lit("/"), F.array_join(F.slice(folders, F.lit(1), k), "/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths))).otherwise(F.array().cast("array<string>"))


def apply_lists(captures: DataFrame, entries: DataFrame, key: str = "page_id") -> DataFrame:
    """(key, url, fetched_at, lists, blocked) for each row of ``captures`` (key, url, fetched_at).

    ``lists`` names, in order, the lists with an entry in force at ``fetched_at`` that covers the URL; ``blocked`` says whether there is one.
    Captures without a URL or time are on no list. Each repeated row gives a row.
    """
    captures = captures.select(F.col(key), "url", "fetched_at")
    # Rows with one URL share one look-up, however many times it was fetched.
    covered = (captures.select("url").distinct().withColumn("pattern", F.explode(url_patterns(F.col("url"))))
               .join(listing_intervals(entries), "pattern")
               .groupBy("url").agg(F.flatten(F.collect_list("intervals")).alias("intervals")))
    at = F.col("fetched_at")
    in_force = F.filter("intervals", lambda i: (i["since"] <= at) & (i["until"].isNull() | (at < i["until"])))
    lists = F.array_sort(F.array_distinct(F.transform(in_force, lambda i: i["list"])))
    return (captures.join(covered, "url", "left")
            .select(key, "url", "fetched_at", F.coalesce(lists, F.array().cast("array<string>")).alias("lists"))
            .withColumn("blocked", F.size("lists") > 0))
