"""Load reports: per fetch day and feed, what the merge did with each item."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnlake.operators.merge import INSERT, UPDATE
from vulnlake.operators.normalize import VALID

log = logging.getLogger(__name__)


def ingest_report(normalized: DataFrame, versions: DataFrame) -> DataFrame:
    """items = every delivered row (repeats included) = skipped + inserted + updated + unchanged.

    ``day_changed`` is true on every row of a fetch day on which any feed
    inserted or updated something.
    """
    applied = versions.select(
        "fetch_date", "feed", F.col("copies").alias("items"), F.lit(0).alias("skipped"),
        (F.col("action") == INSERT).cast("int").alias("inserted"),
        (F.col("action") == UPDATE).cast("int").alias("updated"))
    skipped = normalized.filter(F.col("status") != VALID).select(
        "fetch_date", "feed", F.lit(1).alias("items"), F.lit(1).alias("skipped"),
        F.lit(0).alias("inserted"), F.lit(0).alias("updated"))
    per_feed = (applied.unionByName(skipped).groupBy("fetch_date", "feed")
                .agg(*[F.sum(c).cast("long").alias(c) for c in ("items", "skipped", "inserted", "updated")]))
    day = Window.partitionBy("fetch_date")
    return (per_feed
            .withColumn("unchanged", F.col("items") - F.col("skipped") - F.col("inserted") - F.col("updated"))
            .withColumn("day_changed", F.max((F.col("inserted") + F.col("updated")) > 0).over(day))
            .select("fetch_date", "feed", "items", "skipped", "inserted", "updated", "unchanged", "day_changed"))


def no_change_days(report: DataFrame) -> DataFrame:
    return report.filter(~F.col("day_changed")).select("fetch_date").distinct()


def raise_no_change_alarm(report: DataFrame, notify=None) -> list:
    """Alert on every fetch day that changed nothing (a stalled feed).

    The list of such days is bounded by the number of fetch days, so it is
    collected; ``notify`` receives each day (default: a logged warning).
    """
    days = sorted(r["fetch_date"] for r in no_change_days(report).collect())
    for day in days:
        if notify is not None:
            notify(day)
        else:
            log.warning("feed alarm: nothing inserted or updated on fetch day %s", day)
    return days
