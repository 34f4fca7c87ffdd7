"""Allow and block rules for URLs, applied by a sort-merge range join.

A rule names a host and a path prefix and covers the host with all its
subdomains. Writing a host label by label from the right ("org.example.") turns
"all subdomains" into "all keys with this prefix", which is one interval in sort
order, and a path prefix is an interval as well. URLs and interval starts are
therefore sorted together and swept once by host and once by path. Intervals of
prefixes nest, so the latest start seen carries the whole stack of rules that can
still be open; the innermost one that contains the URL decides.

The sweep is cut into groups that each hold a share of the URLs, whatever their
host, and all rules, so a host with a third of all URLs does not fill one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnlake.llm.columns import ascii_lower, scan

WEB_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_host(url: Column) -> Column:
    """What stands between the first "://" and the next "/", "?", "#" or the end, A-Z lower-cased."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to "?", "#" or the end."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """Labels from the right, each closed by a dot: a host's subdomains are the keys that start with its key."""
    return F.concat(F.array_join(F.reverse(F.split(host, "\\.")), "."), F.lit("."))


def _site_rules(rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rule hosts with the stack of hosts around each, and per host the starts of its path intervals.

    A host inherits the rules of the hosts around it. Among rules that start at the
    same path the one with the longest host counts; each start carries the rules
    whose paths are prefixes of its own, the strongest last.
    """
    rules = rules.select(
        host_key(ascii_lower("host")).alias("host_key"), F.col("path"),
        F.concat(ascii_lower("host"), F.col("path")).alias("rule"), "verdict").filter("host_key is not null and path is not null")
    sites = rules.select(F.col("host_key").alias("site")).distinct()
    labels = F.split(F.col("site"), "\\.")
    around = sites.select("site", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels) - 1), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))).alias("host_key"))
    inherited = around.join(rules, "host_key").groupBy("site", "path").agg(
        F.max(F.struct(F.length("host_key").alias("host_length"), F.length("path").alias("path_length"), "path", "rule", "verdict")).alias("top"))
    hosts = around.join(sites.withColumnRenamed("site", "host_key"), "host_key").groupBy("site").agg(
        F.sort_array(F.collect_list("host_key")).alias("hosts"))
    prefixes = inherited.select("site", F.col("path").alias("start"), F.explode(
        F.transform(F.sequence(F.lit(0), F.length("path")), lambda n: F.left(F.col("path"), n))).alias("path"))
    starts = prefixes.join(inherited, ["site", "path"]).groupBy("site", "start").agg(
        F.sort_array(F.collect_list("top")).alias("stack"))
    return hosts, starts


def _innermost(stack: Column, fits) -> Column:
    return F.try_element_at(F.filter(stack, fits), F.lit(-1))


def apply_url_rules(urls: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow",
                    groups: int | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``urls``.

    ``rules`` has the columns host, path and verdict. Of the rules that fit, the one
    with the longest host wins, then the one with the longest path; equal rules with
    different verdicts resolve to the greater verdict ("block"). A URL that no rule
    fits has a null rule and the verdict ``otherwise``. A null URL, or one without
    "://", has an empty host and path. Repeated rows stay repeated, an empty table
    gives an empty result, and columns of the same names are replaced.
    """
    spark = urls.sparkSession
    groups = groups or int(spark.conf.get("spark.sql.shuffle.partitions"))
    hosts, starts = _site_rules(rules)
    kept = F.struct(*[F.col(f"`{c}`") for c in urls.columns])
    rows = urls.select(
        F.pmod(F.monotonically_increasing_id(), F.lit(groups)).cast("int").alias("_group"), F.lit(1).alias("_kind"),
        url_host(F.col(url)).alias("_host"), url_path(F.col(url)).alias("_path"), kept.alias("_row"))
    rows = rows.withColumn("_key", host_key(F.col("_host")))
    every_group = F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("_group")
    host_starts = hosts.select(every_group, F.lit(0).alias("_kind"), F.col("site").alias("_key"), F.col("hosts").alias("_hosts"))
    path_starts = starts.select(
        every_group, F.lit(0).alias("_kind"), F.col("site").alias("_site"), F.col("start").alias("_path"), F.col("stack").alias("_stack"))

    by_host = Window.partitionBy("_group").orderBy("_key", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    swept = rows.unionByName(host_starts, allowMissingColumns=True)
    swept = swept.withColumn("_hosts", F.last("_hosts", ignorenulls=True).over(by_host)).filter("_kind = 1")
    swept = swept.withColumn("_site", _innermost(F.col("_hosts"), lambda h: F.col("_key").startswith(h))).drop("_hosts", "_key")

    by_path = Window.partitionBy("_group", "_site").orderBy("_path", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    swept = swept.unionByName(path_starts, allowMissingColumns=True)
    swept = swept.withColumn("_stack", F.last("_stack", ignorenulls=True).over(by_path)).filter("_kind = 1")
    hit = _innermost(F.col("_stack"), lambda r: F.col("_path").startswith(r["path"]))
    swept = swept.withColumn("_hit", hit)
    added = {"host": F.col("_host"), "path": F.col("_path"), "rule": F.col("_hit.rule"),
             "verdict": F.coalesce(F.col("_hit.verdict"), F.lit(otherwise))}
    return swept.select(*[F.col(f"_row.`{c}`") for c in urls.columns if c not in added], *[v.alias(k) for k, v in added.items()])


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = spark.createDataFrame(WEB_RULES, "host string, path string, verdict string")
    return apply_url_rules(scan(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")
