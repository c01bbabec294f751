"""Allow and block lists for URLs by a sort-merge range join.

A host is keyed by its reversed labels (``m.example.net`` becomes ``net/example/m/``), so a
rule's host and all its subdomains are one interval of the sorted keys, and intervals nest or
are disjoint. Pages are dealt into ranges of that order; a rule is copied into every range
its interval touches. Within a range a sweep over the sorted keys keeps the stack of rules
that are open, and the longest of those whose path starts the page's path decides.

Range bounds come from a bounded sample and hold a random second key, so a host with a large
share of all pages is spread over many ranges.

A null URL, or one without ``://``, has an empty host and path and fits no rule. Repeated
pages are judged one by one. Rules with a null host or path are ignored; of rules that name
the same host and path, block wins.
"""

from __future__ import annotations

from bisect import bisect_right

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardrobe.llm.text import LOWER, UPPER

SAMPLE_ROWS = 4096
RANGE_ROWS = 100_000  # pages a range holds on average at most
LOCATION = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), LOCATION, 1)
    return F.translate(found, UPPER, LOWER)


def path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), LOCATION, 2)


def host_key(name: Column) -> Column:
    """The labels from the last to the first, each closed by a slash, which no host holds."""
    return F.concat(F.array_join(F.reverse(F.split(name, r"\.")), "/"), F.lit("/"))


def sweep(rules: pd.DataFrame, pages: pd.DataFrame) -> list[tuple[str, str] | None]:
    """The (rule, verdict) of each page, both tables sorted by ``key``."""
    found, stack, at = [], [], 0
    entries = list(zip(rules.key, rules.host, rules.path, rules.verdict))
    for key, where in zip(pages.key, pages.path):
        while at < len(entries) and entries[at][0] <= key:
            while stack and not entries[at][0].startswith(stack[-1][0]):
                stack.pop()
            stack.append(entries[at])
            at += 1
        while stack and not key.startswith(stack[-1][0]):
            stack.pop()
        fits = [(len(h) + len(p), len(h), v == "block", h + p, v)
                for _, h, p, v in stack if where.startswith(p)]
        found.append(max(fits)[3:] if fits else None)
    return found


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` of every row (page_id, url).

    ``rules`` has the columns host, path and verdict (allow or block). A page that no rule
    fits has a null rule and the ``default`` verdict.
    """
    spark = pages.sparkSession
    keyed = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"),
                         F.xxhash64("page_id", "url").alias("draw"))
    keyed = keyed.select("page_id", "host", "path", host_key(F.col("host")).alias("key"), "draw")
    n_pages = keyed.count()
    ranges = max(1 + n_pages // RANGE_ROWS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # The hash picks about SAMPLE_ROWS rows of any table; a second hash spreads equal keys.
    spread = F.xxhash64(F.lit(1), "draw")
    picked = keyed.where(F.pmod("draw", F.lit(max(n_pages, 1))) < SAMPLE_ROWS)
    sample = sorted(map(tuple, picked.select("key", spread).distinct().collect()))
    bounds = [sample[i * len(sample) // ranges] for i in range(1, ranges)] if sample else []

    @F.arrow_udf(T.IntegerType())
    def range_of(keys: pa.Array, draws: pa.Array) -> pa.Array:
        return pa.array([bisect_right(bounds, pair) for pair in zip(keys.to_pylist(), draws.to_pylist())],
                        pa.int32())

    least, most = (F.lit(v).cast("long") for v in (-(1 << 63), (1 << 63) - 1))
    name = F.translate("host", UPPER, LOWER)
    entries = rules.where("host is not null and path is not null").select(
        name.alias("host"), "path", "verdict", host_key(name).alias("key"))
    # "0" follows "/" in code point order, so the interval of "net/" ends before "net0".
    after = F.concat(F.expr("left(key, length(key) - 1)"), F.lit("0"))
    entries = entries.withColumn("range", F.explode(F.sequence(
        range_of("key", least), range_of(after, most))))

    def judge(rules: pd.DataFrame, pages: pd.DataFrame) -> pd.DataFrame:
        pages, rules = (x.sort_values("key", kind="stable") for x in (pages, rules))
        found = sweep(rules, pages)
        texts = {"host": list(pages.host), "path": list(pages.path), "rule": [f and f[0] for f in found],
                 "verdict": [f[1] if f else default for f in found]}
        return pd.DataFrame({"page_id": pages.page_id.array} | {
            name: pd.Series(column, dtype=object) for name, column in texts.items()})

    id_type = pages.schema["page_id"].dataType.simpleString()
    return (entries.groupBy("range").cogroup(keyed.withColumn("range", range_of("key", spread)).groupBy("range"))
            .applyInPandas(judge, f"page_id {id_type}, host string, path string, rule string, verdict string"))
