"""Block and allow lists of web addresses, applied to every page by a sorted sweep.

A host is keyed by its parts in reverse, each followed by a dot: ``blog.example.net``
becomes ``net.example.blog.``. All subdomains of a host then lie in one interval of the
sorted keys, so rules and addresses meet in a sort-merge range join: both are sorted by
key, and one pass keeps a stack of the rules whose interval is still open. Below a host
its rules are nested by path in the same way.

The keys are cut into ranges of similar size. A host with a large share of all pages is
cut too, and a rule goes to each range that its interval touches.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources import read_table

# Host, path and verdict of each rule.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
DEFAULT_VERDICT = "allow"
#: Pages per range, and how many of them are looked at to place its borders.
RANGE_ROWS = 500_000
BORDER_SAMPLE = 50
LOWEST = -(1 << 63)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path: the parts after ``://`` up to a ``/``, and on to a query or fragment.

    Both are empty where the address is null or has no ``://``.
    """
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    """The host's parts in reverse, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def range_borders(keyed: DataFrame) -> list[tuple[str, int]]:
    """``(key, salt)`` pairs that cut the rows into ranges of similar size.

    They come from a sample whose size follows from the number of ranges; they decide
    only where a row is worked on, never its result.
    """
    total = keyed.count()
    ranges = max(int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // RANGE_ROWS))
    share = min(1.0, ranges * BORDER_SAMPLE / max(total, 1))
    drawn = keyed.where(F.pmod(F.xxhash64("salt"), F.lit(1_000_000)) < share * 1_000_000).select("key", "salt")
    sample = sorted(map(tuple, drawn.collect()))
    return sorted({sample[i * len(sample) // ranges] for i in range(1, ranges)}) if sample else []


class OpenRules:
    """The rules that can fit the current host: a stack of hosts, each with its rules nested by path."""

    def __init__(self) -> None:
        self.hosts: list[tuple[str, list[str], list[int], list[tuple[str, str]]]] = []

    def move_to(self, key: str) -> None:
        while self.hosts and not key.startswith(self.hosts[-1][0]):
            self.hosts.pop()

    def open(self, key: str, path: str, rule: str, verdict: str) -> None:
        """Add a rule; those of one host come in order of their paths."""
        self.move_to(key)
        if not self.hosts or self.hosts[-1][0] != key:
            self.hosts.append((key, [], [], []))
        _, paths, outer, rules = self.hosts[-1]
        around = len(paths) - 1
        while around >= 0 and not path.startswith(paths[around]):
            around = outer[around]
        paths.append(path)
        outer.append(around)
        rules.append((rule, verdict))

    def longest(self, key: str, path: str) -> tuple[str | None, str | None]:
        """The longest rule that fits an address, of equally long ones that of the longest host."""
        self.move_to(key)
        best: tuple[str | None, str | None] = (None, None)
        for _, paths, outer, rules in self.hosts:
            at = bisect_right(paths, path) - 1
            while at >= 0 and not path.startswith(paths[at]):
                at = outer[at]
            if at >= 0 and len(rules[at][0]) >= len(best[0] or ""):
                best = rules[at]
        return best


def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each address its rule, over rows sorted by range, key, kind (rules first) and path."""
    current, rules = None, OpenRules()
    for b in batches:
        columns = (b.column(c).to_pylist() for c in ("range", "key", "path", "rule", "verdict"))
        rows, fits = [], []
        for i, (place, key, path, rule, verdict) in enumerate(zip(*columns)):
            if place != current:
                current, rules = place, OpenRules()
            if rule is not None:
                rules.open(key, path, rule, verdict)
            else:
                rows.append(i)
                fits.append(rules.longest(key, path))
        pages = b.select(["page_id", "host", "path"]).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [*pages.columns, pa.array([f[0] for f in fits], pa.string()), pa.array([f[1] for f in fits], pa.string())],
            ["page_id", "host", "path", "rule", "verdict"],
        )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages (page_id, url)``.

    ``rules (host, path, verdict)`` fit their host and all its subdomains, where the
    address's path starts with the rule's. The longest rule wins; without one ``rule`` is
    null and the verdict is ``default``. Rules with a null part are ignored, and of equal
    rules the verdict first in the alphabet counts. Repeated pages are judged one by one.
    A task holds the rules of one host and of the domains above it.
    """
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"), F.xxhash64("page_id", "url").alias("salt"))
    urls = urls.withColumn("key", host_key(F.col("host")))
    borders = range_borders(urls)

    @F.pandas_udf("int")
    def range_of(key: pd.Series, salt: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(borders, pair) for pair in zip(key, salt)], dtype="int32")

    lowered = F.translate("host", ascii_uppercase, ascii_lowercase)
    lists = rules.select(lowered.alias("host"), "path", "verdict").dropna().groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    key, lowest = host_key(F.col("host")), F.lit(LOWEST)
    # The first key after all subdomains: "/" is the character after ".".
    after = F.concat(F.expr("left(key, length(key) - 1)"), F.lit("/"))
    lists = lists.select(
        F.lit(None).cast(pages.schema["page_id"].dataType).alias("page_id"), "host", "path", key.alias("key"),
        F.concat("host", "path").alias("rule"), "verdict",
    ).withColumn("range", F.explode(F.sequence(range_of("key", lowest), range_of(after, lowest))))
    placed = urls.withColumns({
        "rule": F.lit(None).cast("string"), "verdict": F.lit(None).cast("string"), "range": range_of("key", "salt"),
    }).drop("salt")
    together = placed.unionByName(lists).repartition("range").sortWithinPartitions("range", "key", F.col("rule").isNull(), "path")
    id_type = pages.schema["page_id"].dataType.simpleString()
    judged = together.mapInArrow(sweep, f"page_id {id_type}, host string, path string, rule string, verdict string")
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's host, path, rule and verdict under the standing rules."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, sf_dir, "pages"), rules)
