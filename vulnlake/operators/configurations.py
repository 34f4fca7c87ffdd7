"""Applicability trees: CPE match entries at any depth of the configuration nodes.

Each top-level node is kept as raw JSON text (a struct type cannot be
recursive). The first levels are parsed in one pass with a nested schema
whose deepest ``children`` stay raw text; only nodes below that depth go
through a recursive CTE, one distributed step per further level. Typical
trees are flattened in a single pass and the walk still reaches any depth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ENTRY = "struct<vulnerable:boolean,cpe23Uri:string>"
# Levels parsed in one pass (depths 0 .. PARSED_DEPTH); deeper children stay raw JSON text.
PARSED_DEPTH = 3

# Fields of a configuration node read by the recursive walk; children stay raw JSON text.
NODE_SCHEMA = f"operator string, cpe_match array<{ENTRY}>, children array<string>"

_WALK = """
WITH RECURSIVE walk AS (
  SELECT {cols}, depth, node FROM {{top}}
  UNION ALL
  SELECT {wcols}, w.depth + 1 AS depth, c.child AS node
  FROM walk w LATERAL VIEW explode(from_json(w.node, '{schema}').children) c AS child
)
SELECT {cols}, depth, m.cpe23Uri AS cpe23_uri
FROM walk LATERAL VIEW explode(from_json(node, '{schema}').cpe_match) x AS m
WHERE m.vulnerable = true
"""


def nested_node_schema(levels: int) -> str:
    children = "array<string>"
    for _ in range(levels):
        children = f"array<struct<cpe_match:array<{ENTRY}>,children:{children}>>"
    return f"struct<cpe_match:array<{ENTRY}>,children:{children}>"


def _children_type(levels_below: int) -> str:
    children = "array<string>"
    for _ in range(levels_below):
        children = f"array<struct<cpe_match:array<{ENTRY}>,children:{children}>>"
    return children


def _children_or(empty: Column):
    def pick(node: Column) -> Column:
        return F.coalesce(node["children"], empty)
    return pick


def _tag_depth(depth: int):
    def tag(entry: Column) -> Column:
        return F.struct(F.lit(depth).alias("depth"), entry.alias("e"))
    return tag


def _levels(parsed: Column) -> tuple[list[Column], Column]:
    """Per depth 0..PARSED_DEPTH the array of that depth's nodes, and the raw
    text of the children below the last parsed depth."""
    level = F.array(parsed)
    levels = [level]
    for depth in range(PARSED_DEPTH):
        empty = F.array().cast(_children_type(PARSED_DEPTH - depth))
        level = F.flatten(F.transform(level, _children_or(empty)))
        levels.append(level)
    rest = F.flatten(F.transform(level, _children_or(F.array().cast("array<string>"))))
    return levels, rest


def _walk_deeper(top: DataFrame, id_cols: list[str]) -> DataFrame:
    spark: SparkSession = top.sparkSession
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    quoted = ", ".join(f"`{c}`" for c in id_cols)
    wquoted = ", ".join(f"w.`{c}`" for c in id_cols)
    return spark.sql(_WALK.format(cols=quoted, wcols=wquoted, schema=NODE_SCHEMA), top=top)


def flatten_configurations(items: DataFrame, id_cols: list[str], nodes_col: str = "nodes") -> DataFrame:
    """One row per vulnerable CPE entry of each item: ``id_cols``, depth, cpe23_uri.

    Node operators (AND / OR) are ignored; entries whose ``vulnerable`` is
    false or missing are dropped; an item without nodes gives no rows.
    """
    nodes = items.select(*id_cols, F.explode(nodes_col).alias("_node"))
    parsed = nodes.select(*id_cols, F.from_json("_node", nested_node_schema(PARSED_DEPTH)).alias("_n"))
    levels, rest = _levels(F.col("_n"))
    no_entries = F.array().cast(f"array<{ENTRY}>")
    tagged = [F.transform(F.flatten(F.transform(level, lambda n: F.coalesce(n["cpe_match"], no_entries))),
                          _tag_depth(depth))
              for depth, level in enumerate(levels)]
    shallow = (parsed.select(*id_cols, F.inline(F.concat(*tagged)))
               .filter(F.col("e.vulnerable") == F.lit(True))
               .select(*id_cols, F.col("depth").cast("int").alias("depth"), F.col("e.cpe23Uri").alias("cpe23_uri")))
    deeper_top = parsed.select(*id_cols, F.lit(PARSED_DEPTH + 1).alias("depth"), F.explode(rest).alias("node"))
    deeper = _walk_deeper(deeper_top, id_cols).withColumn("depth", F.col("depth").cast("int"))
    return shallow.unionByName(deeper)
