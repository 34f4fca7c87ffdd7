"""CPE 2.3 names: fields split on colons that are not escaped."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field separator is a colon not preceded by a backslash ("\:" stays inside a field).
UNESCAPED_COLON = r"(?<!\\):"


def cpe_fields(uri: Column) -> Column:
    return F.split(uri, UNESCAPED_COLON)


def cpe_part(uri: Column, index: int) -> Column:
    """Zero-based field of a CPE URI; null when the URI is shorter."""
    return F.get(cpe_fields(uri), index)


def cpe_is_complete(uri: Column) -> Column:
    """A URI must have vendor, product and version fields (at least 6 fields)."""
    return F.size(cpe_fields(uri)) >= 6
