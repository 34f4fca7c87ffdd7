"""Filters and searches over the CVE state and the catalogue.

Search parameters are scalars chosen by a user; they are validated on the
driver and turned into Column predicates, so every filter is one Catalyst
plan with its predicates pushed towards the scan.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.functions.keywords import CVE_ID_PATTERN, CWE_ID_PATTERN, contains_like, keyword_id
from vulnlake.operators.sizing import hinted

DATE_MODES = ("from", "until", "between")
CVSS_MODES = ("more_than", "less_than", "equal")
MATCH_MODES = ("all", "any")
_DECIMAL = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")

# Order of the CVE list: newest modification first (nulls first), then publication, then id.
def cve_list_order() -> list[Column]:
    return [F.col("last_modified_date").desc_nulls_first(), F.col("published_date").desc_nulls_first(),
            F.col("cve_id").desc()]


def parse_day(text: str | None) -> dt.datetime | None:
    """A yyyy-MM-dd bound as midnight, or None when missing or not a real date."""
    if not text or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d")
    except ValueError:
        return None


def parse_score(text) -> float | None:
    if text is None:
        return None
    if isinstance(text, (int, float)):
        return float(text)
    return float(text) if _DECIMAL.match(str(text).strip()) else None


def published_predicate(mode: str | None, start: str | None, end: str | None = None) -> Column:
    """Publication-date facet; an unknown mode or a missing or bad date matches nothing."""
    col = F.col("published_date")
    a, b = parse_day(start), parse_day(end)
    if mode == "from" and a:
        return col >= F.lit(a).cast("timestamp_ntz")
    if mode == "until" and a:
        return col <= F.lit(a).cast("timestamp_ntz")
    if mode == "between" and a and b:
        return col.between(F.lit(a).cast("timestamp_ntz"), F.lit(b).cast("timestamp_ntz"))
    return F.lit(False)


def filter_published(state: DataFrame, mode: str | None, start: str | None, end: str | None = None) -> DataFrame:
    return state.filter(published_predicate(mode, start, end))


def modified_predicate(start: dt.datetime | None, end: dt.datetime | None) -> Column:
    """Both bounds inclusive; one bound strict; no bound matches nothing."""
    col = F.col("last_modified_date")
    if start and end:
        return col.between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz"))
    if start:
        return col > F.lit(start).cast("timestamp_ntz")
    if end:
        return col < F.lit(end).cast("timestamp_ntz")
    return F.lit(False)


def filter_modified(state: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    return state.filter(F.coalesce(modified_predicate(start, end), F.lit(False)))


def cvss_predicate(mode: str | None, value) -> Column:
    """Score facet: strict more/less than or exact equality; bad input matches nothing.

    Unscored CVEs carry score 0 in the state, so they compare as 0.
    """
    score = parse_score(value)
    col = F.coalesce(F.col("cvss"), F.lit(0.0))
    if score is None or mode not in CVSS_MODES:
        return F.lit(False)
    lit = F.lit(score).cast("double")
    return {"more_than": col > lit, "less_than": col < lit, "equal": col == lit}[mode]


def filter_cvss(state: DataFrame, mode: str | None, value) -> DataFrame:
    return state.filter(cvss_predicate(mode, value))


def choice_table(spark: SparkSession, cases: Sequence[tuple[int, Sequence[str], str]], name_col: str) -> DataFrame:
    """(case_id, name, wanted, match) rows for facet cases; names are a set per case."""
    rows = []
    for case_id, names, match in cases:
        if match not in MATCH_MODES:
            raise ValueError(f"unknown match mode {match!r}")
        distinct = sorted(set(names))
        for n in distinct:
            rows.append((case_id, n, len(distinct), match))
    schema = f"case_id int, {name_col} string, wanted int, match string"
    return spark.createDataFrame(rows, schema)


def cves_for_all(links: DataFrame, choices: DataFrame, name_col: str, tags: DataFrame | None = None,
                 small: bool = True) -> DataFrame:
    """Relational division over the product links, many cases in one pass.

    ``all``: CVEs linked to every chosen name (an unknown name empties the
    result); ``any``: CVEs linked to at least one. ``name_col`` is a column of
    the links or, with ``tags``, of the products' tags. The chosen names select
    the links before anything is shuffled, so the other links cost a scan only.
    ``small`` says whether the tags may be broadcast.
    """
    chosen, keys = F.broadcast(choices), [name_col]
    if tags is not None:
        chosen, keys = hinted(tags.select("vendor", "product", name_col).join(chosen, name_col), small), ["vendor", "product"]
    hits = links.join(chosen, keys).withColumnRenamed("id_cve", "cve_id")
    counted = (hits.groupBy("case_id", "cve_id", "wanted", "match")
               .agg(F.count_distinct(name_col).alias("_found")))
    keep = (F.col("match") == "any") | (F.col("_found") == F.col("wanted"))
    return counted.filter(keep).select("case_id", "cve_id")


def lookup_by_key(rows: DataFrame, keys: DataFrame, row_key: str, key_col: str = "key") -> DataFrame:
    """Exact, case-sensitive lookup of a key table; a miss gives nothing, repeated keys repeat."""
    return keys.join(rows, keys[key_col] == rows[row_key], "inner")


def keyword_predicate(keyword: str) -> Column:
    """CVEs that one keyword finds.

    An id-shaped keyword looks the normalised id up; '.' lists every CVE;
    other text is a case-insensitive LIKE on descriptions.
    """
    cve_id = keyword_id(keyword, CVE_ID_PATTERN)
    if cve_id is not None:
        return F.col("cve_id") == cve_id
    return F.lit(True) if keyword == "." else contains_like(F.col("description"), keyword)


def search_cves(state: DataFrame, keyword: str) -> tuple[DataFrame, list[Column]]:
    """Rows matching one keyword and the order they are listed in."""
    order = cve_list_order() if keyword == "." else [F.col("cve_id").desc()]
    return state.filter(keyword_predicate(keyword)), order


def rows_by_case(rows: DataFrame, cases: Sequence[tuple[object, Column]], name: str = "case_id") -> DataFrame:
    """Each row once per case whose condition it meets, in one pass over the rows.

    A null condition counts as not met. Rows that meet no case are dropped by a
    plain filter first, which can reach the scan.
    """
    wanted = reduce(lambda a, b: a | b, [met for _, met in cases])
    hits = F.array_compact(F.array(*[F.when(met, F.lit(case)) for case, met in cases]))
    return rows.filter(wanted).withColumn(name, F.explode(hits))


def search_cwes(cwe: DataFrame, keyword: str) -> tuple[DataFrame, list[Column]]:
    cwe_id = keyword_id(keyword, CWE_ID_PATTERN)
    order = [F.col("cwe_id").desc()]
    if cwe_id is not None:
        return cwe.filter(F.col("cwe_id") == cwe_id), order
    hit = contains_like(F.col("name"), keyword) | contains_like(F.col("description"), keyword)
    return cwe.filter(hit), order


def search_vendors(vendors: DataFrame, keyword: str, name_col: str = "vendor") -> DataFrame:
    return vendors.filter(contains_like(F.col(name_col), keyword))


def suggest_names(names: DataFrame, prefixes: DataFrame, name_col: str = "vendor",
                  prefix_col: str = "prefix", min_length: int = 3) -> DataFrame:
    """Names starting with each typed prefix, ignoring case, every character literal.

    An equi-join on the first ``min_length`` lower-cased characters narrows
    the candidates; the full prefix test runs on the joined pairs only.
    """
    def head(c: Column) -> Column:
        return F.substring(F.lower(c), 1, min_length)

    typed = (prefixes.filter(F.length(prefix_col) >= min_length)
             .select(prefix_col, head(F.col(prefix_col)).alias("_head")))
    cands = names.select(name_col, head(F.col(name_col)).alias("_head"))
    joined = typed.join(cands, "_head")
    return (joined.filter(F.startswith(F.lower(F.col(name_col)), F.lower(F.col(prefix_col))))
            .select(prefix_col, name_col))


def facet_condition(facets: dict) -> Column:
    """The date and score facets of one case; false when no facet is active or the match mode is unknown."""
    names = facets.get("os") or facets.get("vendor")
    dated, scored = (facets.get(k) is not None for k in ("date_mode", "cvss_mode"))
    met = F.lit(bool(names or dated or scored) and facets.get("match", "all") in MATCH_MODES)
    if dated:
        met = met & published_predicate(facets["date_mode"], facets.get("date_start"), facets.get("date_end"))
    if scored:
        met = met & cvss_predicate(facets["cvss_mode"], facets.get("cvss_value"))
    return met


def facet_filter_cases(state: DataFrame, links: DataFrame, tags: DataFrame,
                       cases: Sequence[tuple[int, dict]], small: bool = True) -> DataFrame:
    """The rows that pass every active facet of each case: (state columns, case_id).

    ``facets`` keys: date_mode, date_start, date_end, cvss_mode, cvss_value,
    os (names), vendor (names), match ('all' or 'any', for os and vendor).
    No active facet, or any invalid one, gives no rows. The state is read once
    for all cases; the chosen names of all cases are resolved in one relational
    division per facet.
    """
    rows = rows_by_case(state, [(case_id, facet_condition(facets)) for case_id, facets in cases])
    for facet, name_col in (("os", "os_name"), ("vendor", "vendor")):
        chosen = [(case_id, facets[facet], facets.get("match", "all")) for case_id, facets in cases
                  if facets.get(facet) and facets.get("match", "all") in MATCH_MODES]
        if not chosen:
            continue
        choices = choice_table(state.sparkSession, chosen, name_col)
        passing = cves_for_all(links, choices, name_col, tags if facet == "os" else None, small)
        free = ~F.col("case_id").isin([case_id for case_id, _, _ in chosen])
        rows = (rows.join(passing.withColumn("_passes", F.lit(True)), ["case_id", "cve_id"], "left")
                .filter(free | F.col("_passes")).drop("_passes"))
    return rows


def facet_filter(state: DataFrame, links: DataFrame, tags: DataFrame, facets: dict,
                 small: bool = True) -> DataFrame:
    """:func:`facet_filter_cases` for a single set of facets."""
    return facet_filter_cases(state, links, tags, [(0, facets)], small).select(*state.columns)
