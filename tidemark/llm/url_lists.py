"""Checking captured URLs against lists as they stood on the day of the capture.

A list changes: a domain is entered, taken off, entered again. Judging an old capture by today's list would drop pages
that were fine when they were fetched and keep others that were not. So the dated changes of each entry become
intervals in which it is valid, and an as-of join finds the entries in force when a page was fetched.

An entry is a domain, which covers its subdomains (``example.org``), or a host with the start of a path
(``example.org/shop/``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import without


def validity(changes: DataFrame) -> DataFrame:
    """``(entry, valid_from, valid_until)`` from the dated changes ``(entry, listed, since)`` of a list.

    ``valid_until`` is the day of the next change, no longer part of the interval; NULL if there is none. When an
    entry is both listed and taken off on one day, it is listed. Changes without entry, state or day are ignored.
    Letter case counts in paths, but not in hosts.
    """
    host = F.regexp_extract("entry", "^[^/]*", 0)
    entry = F.concat(F.lower(host), F.substr("entry", F.length(host) + 1))
    days = (changes.where("entry IS NOT NULL AND listed IS NOT NULL AND since IS NOT NULL")
            .groupBy(entry.alias("entry"), "since").agg(F.max("listed").alias("listed")))
    following = F.lead("since").over(Window.partitionBy("entry").orderBy("since"))
    return days.withColumn("valid_until", following).where("listed").select(
        "entry", F.col("since").alias("valid_from"), "valid_until")


def matching_entries(url: Column, labels: int, folders: int) -> Column:
    """Every entry that would cover a URL: its domains of up to ``labels`` labels, and its host with the first
    ``folders`` parts of the path. Empty for text that is no URL with a host."""
    host = F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    names = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels))),
                          lambda n: F.array_join(F.slice(names, -n, n), "."))
    path = F.slice(F.split(F.regexp_extract(url, r"//[^/?#]*/([^?#]*)", 1), "/"), 1, folders + 1)
    begun = F.transform(F.sequence(F.lit(1), F.size(path)), lambda n: F.concat(
        host, F.lit("/"), F.array_join(F.slice(path, 1, n), "/"), F.when(n < F.size(path), "/").otherwise("")))
    return F.when(host != "", F.array_distinct(F.concat(domains, begun))).otherwise(F.array().cast("array<string>"))


def check_urls(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Adds to ``captures(url, fetched_at)`` the longest ``entry`` in force at the fetch, and ``listed``.

    A capture without URL or time is not listed. Each set of possible entries is looked up once a day, however many
    pages of a host were fetched, so a host with most of the captures weighs no more than others.
    """
    captures = without(captures, "entry", "listed")
    valid = validity(changes)
    most = valid.agg(F.max(F.size(F.split("entry", r"\."))), F.max(F.size(F.split("entry", "/")))).first()
    asked = captures.withColumn("__entries", matching_entries(F.col("url"), most[0] or 1, most[1] or 1)).withColumn(
        "__day", F.to_date("fetched_at"))
    in_force = (F.col("__day") >= F.col("valid_from")) & (F.col("valid_until").isNull() |
                                                          (F.col("__day") < F.col("valid_until")))
    found = (asked.select("__entries", "__day").distinct().withColumn("__entry", F.explode("__entries"))
             .join(valid, (F.col("__entry") == F.col("entry")) & in_force)
             .groupBy("__entries", "__day").agg(F.max(F.struct(F.length("entry"), "entry"))["entry"].alias("entry")))
    return asked.join(found, ["__entries", "__day"], "left").drop("__entries", "__day").withColumn(
        "listed", F.col("entry").isNotNull())
