"""Block and allow rules for URLs, matched by a sort-merge range join.

A host is written with its labels reversed (``www.example.net`` becomes
``net.example.www.``), so a domain and all its subdomains lie in one interval
of the sorted keys. Pages and rules are sorted together and read once; a
stack holds the rules whose intervals are open at the current page. Intervals
are either nested or apart, so the stack is never deeper than a host has labels.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ROWS_PER_TASK = 200_000
SAMPLED_KEYS = 20_000
JUDGED = "page_id long, host string, path string, rule string, verdict string"


def host_of(url: Column) -> Column:
    """The host: from the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The path: from the host's end up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels in reverse order, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _after(key: str) -> str:
    """The first key behind all subdomains of a key: a slash follows the dot in code order."""
    return key[:-1] + "/"


class OpenRules:
    """The stack of open intervals: for each, its key and its rules by path."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, dict[str, tuple[str, str]]]] = []

    def move(self, key: str) -> None:
        while self.stack and not key.startswith(self.stack[-1][0]):
            self.stack.pop()

    def open(self, key: str, path: str, verdict: str, name: str) -> None:
        self.move(key)
        if not self.stack or self.stack[-1][0] != key:
            self.stack.append((key, {}))
        rules = self.stack[-1][1]
        if path not in rules or verdict == "block":
            rules[path] = (verdict, name)

    def longest(self, path: str) -> tuple[str, str] | None:
        best = None
        for _, rules in reversed(self.stack):
            for size in sorted({len(p) for p in rules}, reverse=True):
                found = rules.get(path[:size]) if size <= len(path) else None
                if found:
                    if best is None or len(found[1]) > len(best[1]):
                        best = found
                    break
        return best


def _sweep(default: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_rules, last, column = OpenRules(), None, 0
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["bucket"] != last:
                    open_rules, last = OpenRules(), row["bucket"]
                if row["is_rule"]:
                    open_rules.open(row["key"], row["path"], row["verdict"], row["name"])
                    continue
                open_rules.move(row["key"])
                verdict, name = open_rules.longest(row["path"]) or (default, None)
                out.append((row["page_id"], row["host"], row["path"], name, verdict))
            columns = list(zip(*out, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64() if i == 0 else pa.string()) for i, c in enumerate(columns)],
                ["page_id", "host", "path", "rule", "verdict"])
    return run


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url",
               default: str = "allow") -> DataFrame:
    """The verdict of the longest rule that fits each page's URL.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``block`` or ``allow``).
    A rule fits its host and all subdomains if the URL's path starts with the
    rule's. The longest rule, host and path together, wins; the longer host on
    a tie, and ``block`` where one rule has both verdicts. Rules with a null
    field are ignored.

    Returns one row per page: ``page_id``, ``host``, ``path``, ``rule`` (host
    and path, or null) and ``verdict``, which is ``default`` where no rule
    fits. A URL that is null or has no ``://`` has an empty host and path.

    Keys are cut into ranges at sampled keys, one range for about
    ``ROWS_PER_TASK`` pages. A rule goes to every range that its interval
    touches. Pages of a host that fills several ranges are dealt among them.
    """
    url = F.col(url_column).cast("string")
    keyed = pages.select(F.col(id_column).cast("long").alias("page_id"), host_of(url).alias("host"),
                         path_of(url).alias("path")).withColumn("key", host_key(F.col("host")))
    total = keyed.count()
    buckets = total // ROWS_PER_TASK + 1
    share = min(1.0, max(SAMPLED_KEYS, 20 * buckets) / max(total, 1))
    sample = sorted(r.key for r in keyed.select("key").sample(share, seed=1).collect()) if buckets > 1 else []
    bounds = [sample[len(sample) * i // buckets] for i in range(1, buckets)] if sample else []

    def of_pages(keys: pa.Array, deal: pa.Array) -> pa.Array:
        found = []
        for key, n in zip(keys.to_pylist(), deal.to_pylist(), strict=True):
            low = bisect_left(bounds, key)
            found.append(low + n % (bisect_right(bounds, key) - low + 1))
        return pa.array(found, pa.int32())

    def of_rules(keys: pa.Array) -> pa.Array:
        return pa.array([list(range(bisect_left(bounds, k), bisect_right(bounds, _after(k)) + 1))
                         for k in keys.to_pylist()], pa.list_(pa.int32()))

    placed = keyed.select(
        F.arrow_udf(of_pages, "int")("key", F.xxhash64("page_id", "path")).alias("bucket"), "key",
        F.lit(False).alias("is_rule"), "page_id", "host", "path", F.lit(None).cast("string").alias("verdict"),
        F.lit(None).cast("string").alias("name"))
    named = (rules.select(F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict").dropna()
             .withColumn("key", host_key(F.col("host"))))
    spread = named.select(
        F.explode(F.arrow_udf(of_rules, "array<int>")("key")).alias("bucket"), "key", F.lit(True).alias("is_rule"),
        F.lit(None).cast("long").alias("page_id"), "host", "path", "verdict", F.concat("host", "path").alias("name"))
    return (placed.unionByName(spread).repartitionById(buckets, "bucket")
            .sortWithinPartitions("bucket", "key", F.desc("is_rule"))
            .mapInArrow(_sweep(default), JUDGED))
