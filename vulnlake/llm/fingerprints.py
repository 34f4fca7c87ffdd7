"""Document fingerprints from spot signatures.

Common words are spread evenly through running text and rare in menus and lists. Each
one anchors a signature: the word with the two content words that follow it. Texts
without such anchors are described by their words. How alike two texts are is the
Jaccard similarity of their whole signature sets. The 64 signatures of smallest hash
are printed as a text's fingerprint.

``find_alike`` looks texts up in a corpus by their whole signature sets. Sets are
partitioned by length, so that only neighbouring partitions can hold sets of the wanted
similarity, and a pair is compared only if it shares one of the rarest signatures of both.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnlake.llm.columns import WORD_GAP, range_bounds, range_index, scan, with_value
from vulnlake.session import Scratch

#: Very common English, French, Spanish and German words.
ANCHORS = """
a an and are as at be by for from in is it of on or that the this to was with
au de des du elle en est et la le les pas pour que qui sur un une
con del el las los no para por se su y
als auf das den der die ein eine für ist mit nicht sich und von zu
""".split()
CHAIN, REACH, SIZE = 2, 8, 64


def _signatures(words: Column) -> Column:
    def at(word: Column, i: Column) -> Column:
        chain = F.slice(F.filter(F.slice(words, i + 2, REACH), lambda w: ~w.isin(ANCHORS)), 1, CHAIN)
        return F.when(word.isin(ANCHORS), F.xxhash64(word, chain))
    return F.filter(F.transform(words, at), lambda s: s.isNotNull())


def _described(text: Column, use) -> Column:
    """Apply ``use`` to the signature hashes of a text, or to those of its words if it has no anchors."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), WORD_GAP), lambda w: w != "")
    return with_value(words, lambda w: with_value(_signatures(w), lambda s: use(F.when(F.size(s) > 0, s).otherwise(F.transform(w, lambda x: F.xxhash64(x))))))


def spot_set(text: Column) -> Column:
    """All distinct signature hashes of a text, ascending; empty for a text without words."""
    return _described(text, lambda hashes: F.sort_array(F.array_distinct(hashes)))


def as_text(signatures: Column) -> Column:
    """The first signatures of a set, by the upper half of their hashes, as hexadecimal text."""
    return F.array_join(F.transform(F.slice(signatures, 1, SIZE), lambda h: F.substring(F.lpad(F.lower(F.hex(h)), 16, "0"), 1, 8)), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets, 0 to 1; two empty sets are alike."""
    def similarity(common: Column) -> Column:
        joint = F.size(a) + F.size(b) - common
        return F.when(joint == 0, 1.0).otherwise(common / joint)
    return with_value(F.size(F.array_intersect(a, b)), similarity)


def with_next(docs: DataFrame, columns: list[str], parts: int) -> DataFrame:
    """Add ``next_<column>`` of the following row by descending ``id``; the first row follows the last.

    Rows are dealt into ranges of ids. The topmost rows of a range are also sent to the
    range above, where they follow its last row, so no range needs more than its own rows.
    """
    bounds = range_bounds(docs, "id", parts)
    docs = docs.withColumn("part", range_index(F.col("id"), bounds))
    tops = sorted(map(tuple, docs.groupBy("part").agg(F.max("id")).collect()))
    above = {top: tops[(i + 1) % len(tops)][0] for i, (_, top) in enumerate(tops)}
    copies = F.array(F.struct(F.col("part"), F.lit(False).alias("extra")))
    if above:
        targets = F.create_map(*[F.lit(x) for pair in above.items() for x in pair])
        extra = F.struct(targets[F.col("id")].alias("part"), F.lit(True).alias("extra"))
        copies = F.when(F.col("id").isin(list(above)), F.array_append(copies, extra)).otherwise(copies)
    dealt = docs.withColumn("to", F.explode(copies)).withColumns({"part": F.col("to.part"), "extra": F.col("to.extra")}).drop("to")
    order = Window.partitionBy("part").orderBy("extra", F.desc("id"), "tag")
    return dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns}).filter("not extra").drop("part", "extra", "tag")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts of ``docs`` (doc_id, text) and of an edited form of each.

    The edited text has its last half replaced by the start of the next document, by
    descending doc_id. Null texts count as empty, null ids come last, and rows with equal
    ids follow each other by a hash of their texts. Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next; the last two compare whole
    signature sets.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumns({"tag": F.xxhash64("text"), "spots": spot_set(F.col("text"))})
    rows = with_next(rows, ["text", "spots"], parts)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    rows = rows.select("doc_id", F.length("text").cast("long").alias("n_chars"), "spots", "next_spots", edited.alias("edited"))
    rows = rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "spots", "next_spots", spot_set(F.col("edited")).alias("edited_spots"))
    return rows.select("doc_id", "n_chars", "edited_sha256", as_text(F.col("spots")).alias("fingerprint"), as_text(F.col("edited_spots")).alias("edited_fingerprint"),
                       likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"), likeness(F.col("spots"), F.col("next_spots")).alias("near_next"))


def find_alike(docs: DataFrame, is_query: Column, percent: int = 75) -> tuple[DataFrame, DataFrame]:
    """Look the rows of ``docs`` (doc_id, text) that meet ``is_query`` up among all rows.

    Rows with equal signature sets form a class, named by its smallest doc_id; a large group
    of copies is thus compared once. Returns the members (doc_id, class_id) and the pairs
    (query_class, class_id, similarity) of different classes whose sets have a similarity of
    at least ``percent`` / 100, where the first holds a query. Texts without words and rows
    with a null doc_id belong to no class.
    """
    scratch = Scratch(docs.sparkSession, "alike")
    rows = docs.filter("doc_id is not null").select("doc_id", F.coalesce(is_query, F.lit(False)).alias("asks"), spot_set(F.col("text")).alias("signatures"))
    rows = scratch.save("sets", rows.filter(F.size("signatures") > 0).withColumn("content", F.xxhash64("signatures")))
    classes = rows.groupBy("content").agg(F.min("doc_id").alias("class_id"), F.max("asks").alias("asks"), F.min_by("signatures", "doc_id").alias("signatures"))
    classes = scratch.save("classes", classes.withColumn("n", F.size("signatures")))

    single = classes.select("class_id", "asks", "n", F.explode("signatures").alias("signature"))
    spread = single.groupBy("signature").agg(F.count("*").alias("spread"))
    by_rarity = single.join(spread, "signature").groupBy("class_id", "asks", "n").agg(F.sort_array(F.collect_list(F.struct("spread", "signature"))).alias("ordered"))
    # Alike sets share a signature among the first n - ceil(n * percent / 100) + 1 of each.
    first = F.slice("ordered", 1, F.expr(f"int(n - (n * {percent} + 99) div 100 + 1)"))
    # Each partition is a little wider than the ratio of lengths that the similarity allows.
    partition = F.floor(F.log(F.col("n").cast("double")) / math.log(100 / (percent - 1)))
    keys = scratch.save("keys", by_rarity.select("class_id", "asks", "n", partition.alias("partition"), F.explode(first).alias("key")).withColumn("key", F.col("key.signature")))

    asked = keys.filter("asks").select(F.col("class_id").alias("query_class"), F.col("n").alias("query_n"), "key",
                                       F.explode(F.sequence(F.col("partition") - 1, F.col("partition") + 1)).alias("partition"))
    met = asked.join(keys.drop("asks"), ["partition", "key"]).filter(
        f"query_class <> class_id and 100 * least(n, query_n) >= {percent} * greatest(n, query_n)").select("query_class", "class_id").distinct()
    sides = classes.select("class_id", "signatures"), classes.select(F.col("class_id").alias("query_class"), F.col("signatures").alias("asked"))
    common = F.size(F.array_intersect("signatures", "asked"))
    compared = met.join(sides[0], "class_id").join(sides[1], "query_class").withColumn("common", common).withColumn("joint", F.size("signatures") + F.size("asked") - F.col("common"))
    pairs = compared.filter(f"100 * common >= {percent} * joint").select("query_class", "class_id", (F.col("common") / F.col("joint")).alias("similarity"))
    return rows.join(classes.select("content", "class_id"), "content").select("doc_id", "class_id"), pairs


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and its likeness to an edited form and to the next document."""
    return fingerprint_documents(scan(spark, data_dir, "documents").select("doc_id", "text"))
