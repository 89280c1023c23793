"""Judging urls by rules on host and path prefixes, as a sort-merge range join.

A rule covers every key that starts with its own key, which is an interval of
the sorted keys. Hosts are written label by label from the end, so that
``www.example.net`` becomes ``net.example.www``. A url has one key for its host
and one for each parent domain, all with the full path. Keys and rules are
sorted together, and a sweep over them carries the rules that are open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelgraph.llm.columns import MOST_HOT_KEYS, ascii_lower


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a url; both are empty for null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    return (ascii_lower(F.regexp_extract(rest, r"^([^/?#]*)", 1)),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def _reversed_host(labels: Column) -> Column:
    return F.array_join(F.reverse(labels), ".")


def open_rules(rules: DataFrame) -> DataFrame:
    """``(domain, path, stack)``: for each rule, all rules that are open where it begins.

    The stack holds the rule itself and those on the same domain whose path is
    a prefix of its own, as ``(length, path, verdict)``, shortest first.
    """
    domain = _reversed_host(F.split(ascii_lower(F.col("host")), r"\."))
    own = (rules.groupBy(domain.alias("domain"), "path").agg(F.max("verdict").alias("verdict"))
           .where(F.col("domain").isNotNull() & F.col("path").isNotNull()))
    prefixes = own.select("domain", F.col("path").alias("whole"),
                          F.explode(F.sequence(F.lit(0), F.length("path"))).alias("length"))
    prefixes = prefixes.select("domain", "whole", "length", F.expr("left(whole, length)").alias("path"))
    return (prefixes.join(own, ["domain", "path"]).groupBy("domain", F.col("whole").alias("path"))
            .agg(F.array_sort(F.collect_list(F.struct("length", "path", "verdict"))).alias("stack")))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The verdict on every row of ``pages(page_id, url)`` by ``rules(host, path, verdict)``.

    A rule fits its host and all subdomains of it if the url's path starts with
    the rule's path. Of several rules the longest, host and path together, wins,
    and of equally long ones that with the longer host. Of rules with the same
    host and path the larger verdict counts. Rules with a null are ignored.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (host and path of the
    winner, else null) and ``verdict`` (the winner's, else ``default``). Repeated
    rows and null ids come back as often as they are there.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")
    keys = urls.select("*", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda n: _reversed_host(F.slice(labels, F.size(labels) - n + 1, n)))).alias("domain"))

    # A domain with many urls is swept in several parts, each with a copy of its rules.
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = keys.groupBy("domain").count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    hot = F.broadcast(counts.where(F.col("count") * MOST_HOT_KEYS > total)
                      .select("domain", F.ceil(F.col("count") * parts / total).alias("parts")))
    keys = (keys.join(hot, "domain", "left")
            .withColumn("part", F.pmod(F.xxhash64("page_id", "host", "path"), F.coalesce("parts", F.lit(1)))))
    starts = (open_rules(rules).join(hot, "domain", "left")
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))))

    # At equal paths a rule comes before the urls it covers.
    swept = starts.select("domain", F.col("part").cast("long"), "path", "stack", F.lit(0).alias("is_url"),
                          F.lit(None).cast("bigint").alias("page_id"), F.lit(None).cast("string").alias("host"))
    swept = swept.unionByName(keys.select(
        "domain", F.col("part").cast("long"), "path", F.lit(None).cast(swept.schema["stack"].dataType).alias("stack"),
        F.lit(1).alias("is_url"), "page_id", "host"))
    sweep = Window.partitionBy("domain", "part").orderBy("path", "is_url")
    rule_host = _reversed_host(F.split("domain", r"\."))
    found = (swept.withColumn("open", F.last("stack", ignorenulls=True).over(sweep)).where("is_url = 1")
             .withColumn("rule", F.when(F.size("open") > 0, F.try_element_at(F.filter(
                 "open", lambda rule: F.startswith(F.col("path"), rule["path"])), F.lit(-1))))
             .select("page_id", "host", "path", F.when(F.col("rule").isNotNull(), F.struct(
                 (F.length("domain") + F.col("rule.length")).alias("length"), F.length("domain").alias("host_length"),
                 F.concat(rule_host, "rule.path").alias("rule"), F.col("rule.verdict").alias("verdict"))).alias("best")))
    # Each row has as many keys as its host has labels; more rows than that are repeats of it.
    return (found.groupBy("page_id", "host", "path").agg(F.max("best").alias("best"), F.count("*").alias("n"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), (F.col("n") / F.size(F.split("host", r"\."))).cast("int"))))
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
