"""Display fields of a CVE: score bands, summaries and formatted dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DISPLAY_TIME_FORMAT = "dd-MM-yyyy - HH:mm"
NOT_SET = "Not set"


def cvss_band(cvss: Column) -> Column:
    """4 from 9.5, 3 from 8.0, 2 from 6.6, else 1 (double comparisons)."""
    return (F.when(cvss >= 9.5, 4).when(cvss >= 8.0, 3).when(cvss >= 6.6, 2).otherwise(1)).cast("int")


def one_decimal(value: Column) -> Column:
    return F.format_string("%.1f", value)


def cvss_label(cvss: Column) -> Column:
    """'Not set' for an unscored CVE (score 0), else the score with one decimal."""
    return F.when(cvss == 0, F.lit(NOT_SET)).otherwise(one_decimal(cvss))


def summary(description: Column, length: int = 250) -> Column:
    return F.substring(description, 1, length)


def title(cve_id: Column, description: Column, length: int = 100) -> Column:
    return F.concat(cve_id, F.lit(" - "), F.substring(description, 1, length))


def impact_class(impact: Column) -> Column:
    return F.when(impact.isNotNull(), F.concat(F.lit("impact-"), F.lower(impact)))


def display_time(ts: Column) -> Column:
    return F.date_format(ts, DISPLAY_TIME_FORMAT)
