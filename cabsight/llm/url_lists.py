"""Block lists that change over time, applied to page captures as of their fetch time.

A list is a log of dated entries that add or remove a domain. Each entry holds until the next
one of its list and domain, which gives periods; a capture is blocked if an adding entry for
its host or a parent domain held when it was fetched. The periods are gathered once per host,
so each capture takes part in a single join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """Lower-case host of a URL without user and port; null if it has none."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)
    return F.when(host != "", F.rtrim(host, F.lit(".")))


def block_periods(entries: DataFrame) -> DataFrame:
    """Periods during which a list blocks a domain: ``list_name``, ``domain``, ``valid_from``
    and ``valid_to`` (exclusive, null while it lasts).

    ``entries`` has ``list_name``, ``domain``, ``action`` (``add`` or ``remove``) and ``dated``.
    Repeated entries change nothing, and of entries with one date a removal is the later one.
    Entries without a domain, an action or a date are ignored.
    """
    log = entries.select("list_name", F.lower("domain").alias("domain"), "action",
                         F.col("dated").alias("valid_from")).dropna(subset=["domain", "action", "valid_from"])
    order = Window.partitionBy("list_name", "domain").orderBy("valid_from", "action")
    return (log.distinct().withColumn("valid_to", F.lead("valid_from").over(order))
            .where("action = 'add' and (valid_to is null or valid_to > valid_from)").drop("action"))


def filter_captures(captures: DataFrame, entries: DataFrame, url_col: str = "url",
                    time_col: str = "fetched_at") -> DataFrame:
    """Adds to every capture ``host``, ``blocked`` and ``blocked_by``.

    ``blocked_by`` lists, in order, ``list:domain`` for each period that held at the fetch
    time. Captures without a host or a time are not blocked. Columns with the names of the new
    ones are replaced.
    """
    placed = captures.withColumn("host", host_of(F.col(url_col)))
    labels = F.split("host", r"\.")
    domains = placed.select("host").dropna().distinct().select("host", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("domain"))
    periods = (domains.join(block_periods(entries), "domain").groupBy("host")
               .agg(F.collect_list(F.struct("list_name", "domain", "valid_from", "valid_to")).alias("_periods")))
    at = F.col(time_col)
    held = F.filter("_periods", lambda p: (p.valid_from <= at) & (p.valid_to.isNull() | (at < p.valid_to)))
    names = F.array_sort(F.transform(held, lambda p: F.concat_ws(":", p.list_name, p.domain)))
    return (placed.join(periods, "host", "left")
            .withColumn("blocked_by", F.coalesce(names, F.array().cast("array<string>"))).drop("_periods")
            .withColumn("blocked", F.size("blocked_by") > 0)
            .select(*[c for c in captures.columns if c not in ("host", "blocked", "blocked_by")],
                    "host", "blocked", "blocked_by"))
