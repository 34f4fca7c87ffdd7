"""Finds which of very many names stand in which of very many texts.

Texts are cut into runs of consecutive words, as long as names are, and names are looked up by
the whole run. So texts only meet the names that stand in them, not all that share a word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlake.session import materialize

WORD_CHARACTER, OTHER_CHARACTER = r"[\p{L}\p{Nd}]", r"[^\p{L}\p{Nd}]"


def plain(text: Column) -> Column:
    """Lower case, no backslashes, underscores as spaces, single spaces, none at the ends."""
    spaced = F.translate(F.lower(text), "_\\", " ")
    return F.regexp_replace(F.regexp_replace(spaced, r"(?U)\s+", " "), "^ | $", "")


def words(text: Column) -> Column:
    """The distinct runs of letters and digits."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"({WORD_CHARACTER}+)"), F.lit(1)))


def pieces(text: Column) -> Column:
    """Runs of letters and digits and what stands between them, in turn."""
    return F.regexp_extract_all(text, F.lit(f"({WORD_CHARACTER}+|{OTHER_CHARACTER}+)"), F.lit(1))


def core(name: Column) -> Column:
    """A name from its first to its last letter or digit."""
    return F.regexp_replace(name, f"^{OTHER_CHARACTER}+|{OTHER_CHARACTER}+$", "")


def cores_in_texts(texts: DataFrame, names: DataFrame) -> DataFrame:
    """(id, name) for every name whose :func:`core` stands in a text; what the name has around it is not compared."""
    cores = names.select("name", core(F.col("name")).alias("run")).filter("run != ''")
    sizes = cores.agg(F.collect_set(F.size(pieces(F.col("run")))).alias("sizes"))
    starts = (texts.select("id", pieces(F.col("text")).alias("pieces")).crossJoin(F.broadcast(sizes))
              .select("id", "pieces", F.explode("sizes").alias("size")).filter("size <= size(pieces)"))
    runs = starts.select("id", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("pieces") - F.col("size") + 1), lambda i: F.array_join(F.slice("pieces", i, F.col("size")), ""))).alias("run"))
    return runs.join(cores, "run").select("id", "name").distinct()


def names_in_texts(texts: DataFrame, names: DataFrame) -> DataFrame:
    """(id, name) for every name that stands as whole words in the text of an id.

    ``texts`` holds id and text, ``names`` distinct names, both already :func:`plain`. The
    characters next to a name must be neither letters nor digits.
    """
    near = cores_in_texts(texts, names).join(texts, "id")
    whole = F.concat(F.lit(f"(?<!{WORD_CHARACTER})\\Q"), F.col("name"), F.lit(f"\\E(?!{WORD_CHARACTER})"))
    return near.filter(F.regexp_like("text", whole)).select("id", "name")


def suggest_products(cves: DataFrame, products: DataFrame) -> DataFrame:
    """(cve_id, vendor, product) where a description holds both names of a catalogue product.

    Names are compared as :func:`plain` text; those without a letter or digit are never suggested.
    """
    texts = materialize(cves.select(F.col("cve_id").alias("id"), plain(F.col("description")).alias("text")), "texts")
    pairs = products.select("vendor", "product", plain(F.col("vendor")).alias("_v"), plain(F.col("product")).alias("_p"))
    names = pairs.select(F.explode(F.array("_v", "_p")).alias("name")).distinct()
    hits = materialize(names_in_texts(texts, names), "names-found")
    # Few vendors share a product's name, but a text may hold very many names: they are not paired with each other.
    named = hits.withColumnRenamed("name", "_p").join(pairs, "_p")
    return named.join(hits.withColumnRenamed("name", "_v"), ["id", "_v"]).select(F.col("id").alias("cve_id"), "vendor", "product")
