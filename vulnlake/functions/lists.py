"""Lists stored as pipe-joined text (references, prerequisites, mitigations)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "|"


def pack_list(col: Column) -> Column:
    """Join a list with '|'; a null or empty list packs to null (not to '')."""
    return F.when(F.size(col) > 0, F.array_join(col, SEPARATOR))


def unpack_list(col: Column) -> Column:
    """Split packed text on every '|', keeping empty pieces; null stays null."""
    return F.when(col.isNotNull(), F.split(col, r"\|", -1))
