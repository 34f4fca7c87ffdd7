"""Finds stored CVEs that differ from the newest version the feeds have delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.operators.merge import MERGE_ORDER, last_per_key
from vulnlake.operators.normalize import QUARANTINED, REJECTED
from vulnlake.schemas import CVE_COLUMNS

WITHDRAWN, OUTDATED = "withdrawn", "outdated"


def compare_with_newest(state: DataFrame, normalized: DataFrame) -> DataFrame:
    """Each CVE of ``state`` with what is wrong with it: cve_id, ``stored`` and ``newest`` rows,
    ``changed_columns`` and ``problem`` (withdrawn, outdated or null).

    The newest item has the latest modification; of equally late ones the last in merge order
    counts, rejected items included. A CVE without any item is taken to be right.
    """
    values = [c for c in CVE_COLUMNS if c != "cve_id"]
    usable = normalized.filter(F.col("status") != QUARANTINED).select("cve_id", "status", *values, *MERGE_ORDER)
    newest = last_per_key(usable, ["cve_id"], ["last_modified_date", *MERGE_ORDER])
    pairs = (state.select("cve_id", F.struct(*values).alias("stored"))
             .join(newest.select("cve_id", "status", F.struct(*values).alias("newest")), "cve_id", "left"))
    differing = [F.when(~F.col(f"stored.{c}").eqNullSafe(F.col(f"newest.{c}")), F.lit(c)) for c in sorted(values)]
    withdrawn = F.col("status") == REJECTED
    changed = F.when(F.col("newest").isNull() | withdrawn, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differing)))
    problem = F.when(withdrawn, WITHDRAWN).when(F.size("changed_columns") > 0, OUTDATED)
    return pairs.withColumn("changed_columns", changed).withColumn("problem", problem).drop("status")


def problems(compared: DataFrame) -> DataFrame:
    """The CVEs that are wrong, with the columns that differ and both modification times."""
    return compared.filter(F.col("problem").isNotNull()).select(
        "cve_id", F.col("problem").alias("status"), "changed_columns",
        F.col("stored.last_modified_date").alias("stored_modified"), F.col("newest.last_modified_date").alias("newest_modified"))


def corrected_state(compared: DataFrame) -> DataFrame:
    """The CVE table with the newest version of each CVE and without withdrawn ones."""
    right = compared.filter(~F.col("problem").eqNullSafe(WITHDRAWN))
    return right.select("cve_id", F.coalesce("newest", "stored").alias("_row")).select("cve_id", "_row.*").select(*CVE_COLUMNS)
