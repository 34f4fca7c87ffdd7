"""Pages of ordered lists with exact positions and totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnlake.operators.ordering import number_rows, page_bounds

# Pages ending within this many rows are cut with a bounded top-k; deeper pages
# number the whole list in parallel instead of holding the skipped rows in one task.
TOP_K_PAGE_LIMIT = 100_000


def page(df: DataFrame, order: list[Column], page_no: int, size: int, pos_col: str = "pos",
         with_total: bool = True) -> DataFrame:
    """Rows at 1-based positions (page-1)*size+1 .. page*size of ``df`` in ``order``.

    A page past the end is empty, a last page may be partial and a page below
    1 is empty. ``total`` is the exact size of the whole list.
    """
    bounds = page_bounds(page_no, size)
    if bounds is None:
        rows = df.limit(0).withColumn(pos_col, F.lit(None).cast("long"))
    else:
        first, last = bounds
        if last <= TOP_K_PAGE_LIMIT:
            cut = df.orderBy(*order).offset(first - 1).limit(size)
            rows = cut.withColumn(pos_col, F.row_number().over(Window.orderBy(*order)) + F.lit(first - 1))
        else:
            rows = number_rows(df, order, pos_col).filter(F.col(pos_col).between(first, last))
        rows = rows.withColumn(pos_col, F.col(pos_col).cast("long"))
    if with_total:
        total = df.agg(F.count(F.lit(1)).alias("total"))
        rows = rows.crossJoin(total)
    return rows
