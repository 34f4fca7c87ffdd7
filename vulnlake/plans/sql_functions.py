"""The catalogue as SQL: tables as views, searches and rankings as SQL table functions.

After :func:`register_catalog`, analysts can write for example::

    SELECT * FROM search_cves('overflow');
    SELECT * FROM top_vendors(10);
    SELECT * FROM cves_by_vendor('helixor');
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.functions.keywords import CVE_ID_PATTERN, CWE_ID_PATTERN
from vulnlake.operators import catalog as cat_ops
from vulnlake.plans.context import Catalog
from vulnlake.plans.subscriptions import Intake


def _identifier(pattern: str) -> str:
    """SQL for the first identifier in a keyword, '' when it has none."""
    term = r"upper(regexp_replace(keyword, '(?U)^\\s+|\\s+$', ''))"
    return f"regexp_extract({term}, '{pattern}', 0)".replace(r"\d", "[0-9]")


def _contains(column: str) -> str:
    """SQL for a case-insensitive match in which only % and _ of the keyword are wildcards."""
    return (rf"coalesce(lower({column}) LIKE concat('%', replace(lower(keyword), '\u0001', '\u0001\u0001'), '%') "
            r"ESCAPE '\u0001', false)")


# Table functions: name, signature, result columns, body.
TABLE_FUNCTIONS = [
    ("search_cves", "keyword STRING",
     "cve_id STRING, description STRING, cvss DOUBLE, last_modified_date TIMESTAMP_NTZ",
     f"""SELECT cve_id, description, cvss, last_modified_date FROM cve
        WHERE CASE WHEN {_identifier(CVE_ID_PATTERN)} <> '' THEN cve_id = {_identifier(CVE_ID_PATTERN)}
                   WHEN keyword = '.' THEN true ELSE {_contains('description')} END"""),
    ("search_cwes", "keyword STRING", "cwe_id STRING, name STRING",
     f"""SELECT cwe_id, name FROM cwe
        WHERE CASE WHEN {_identifier(CWE_ID_PATTERN)} <> '' THEN cwe_id = {_identifier(CWE_ID_PATTERN)}
                   ELSE {_contains('name')} OR {_contains('description')} END"""),
    ("search_vendors", "keyword STRING", "name STRING", f"SELECT name FROM vendor WHERE {_contains('name')}"),
    ("lookup_cve", "id STRING", "cve_id STRING, description STRING, cvss DOUBLE",
     "SELECT cve_id, description, cvss FROM cve WHERE cve_id = id"),
    ("top_cves", "as_of TIMESTAMP_NTZ", "rank INT, cve_id STRING, cvss DOUBLE, published_date TIMESTAMP_NTZ",
     """SELECT rn, cve_id, cvss, published_date FROM (
          SELECT *, row_number() OVER (ORDER BY cvss DESC, published_date DESC, cve_id DESC) AS rn FROM cve
          WHERE published_date BETWEEN CAST(date_sub(CAST(as_of AS DATE), 7) AS TIMESTAMP_NTZ) AND as_of)
        WHERE rn <= 10"""),
    ("cves_by_vendor", "vendor_name STRING", "cve_id STRING",
     "SELECT DISTINCT id_cve AS cve_id FROM cve_product WHERE vendor = vendor_name"),
    ("cves_by_product", "vendor_name STRING, product_name STRING", "cve_id STRING",
     "SELECT DISTINCT id_cve AS cve_id FROM cve_product WHERE vendor = vendor_name AND product = product_name"),
    ("cves_by_os", "os STRING", "cve_id STRING",
     """SELECT DISTINCT l.id_cve AS cve_id FROM cve_product l
        JOIN os_tags t ON l.vendor = t.vendor AND l.product = t.product WHERE t.os_name = os"""),
    ("cwes_for_cve", "id STRING", "cwe_id STRING, name STRING, description STRING",
     "SELECT w.cwe_id, w.name, w.description FROM cve_cwe l JOIN cwe w ON l.id_cwe = w.cwe_id WHERE l.id_cve = id"),
    ("capecs_for_cwe", "id STRING", "capec_id STRING, name STRING",
     "SELECT c.capec_id, c.name FROM cwe_capec l JOIN capec c ON l.id_capec = c.capec_id WHERE l.id_cwe = id"),
    ("products_for_vendor", "vendor_name STRING", "product STRING",
     "SELECT DISTINCT product FROM cve_product WHERE vendor = vendor_name"),
    ("vendor_cve_count", "vendor_name STRING", "n_links BIGINT, n_cves BIGINT",
     """SELECT count(*) AS n_links, count(DISTINCT id_cve) AS n_cves FROM cve_product
        WHERE vendor = vendor_name"""),
    ("top_vendors", "k INT", "vendor STRING, vulns BIGINT",
     """SELECT vendor, vulns FROM (
          SELECT vendor, vulns, row_number() OVER (ORDER BY vulns DESC, vendor DESC) AS rn
          FROM (SELECT vendor, count(DISTINCT id_cve) AS vulns FROM cve_product GROUP BY vendor))
        WHERE rn <= k"""),
    ("cves_modified_between", "start_ts TIMESTAMP_NTZ, end_ts TIMESTAMP_NTZ",
     "cve_id STRING, last_modified_date TIMESTAMP_NTZ",
     "SELECT cve_id, last_modified_date FROM cve WHERE last_modified_date BETWEEN start_ts AND end_ts"),
]


def register_catalog(spark: SparkSession, cat: Catalog, with_subscriptions: bool = True) -> list[str]:
    """Register the catalogue views and table functions in the session; return the view names."""
    views: dict[str, DataFrame] = {
        "cve": cat.state,
        "cve_cwe": cat.cve_cwe,
        "cve_product": cat.links,
        "vendor": cat_ops.vendor_table(cat.links),
        "product": cat_ops.product_table(cat.links),
        "os_tags": cat.tags,
        "cwe": cat.cwe,
        "capec": cat.capec,
        "cwe_capec": cat.cwe_capec,
    }
    if with_subscriptions:
        views["subscription"] = Intake(cat).subscriptions()
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    for name, args, returns, body in TABLE_FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({args}) RETURNS TABLE ({returns}) RETURN {body}")
    return sorted(views)


def sql_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL surface and call each table function once, as (function, cve_or_name, value)."""
    cat = Catalog(spark, data_dir)
    register_catalog(spark, cat)
    calls = [
        spark.sql("SELECT 'top_vendors' AS function, vendor AS name, CAST(vulns AS STRING) AS value "
                  "FROM top_vendors(10)"),
        spark.sql("SELECT 'search_cves' AS function, cve_id AS name, CAST(cvss AS STRING) AS value "
                  "FROM search_cves('overflow')"),
        spark.sql("SELECT 'cves_by_vendor' AS function, cve_id AS name, 'helixor' AS value "
                  "FROM cves_by_vendor('helixor')"),
        spark.sql("SELECT 'cves_by_os' AS function, cve_id AS name, 'Helix OS' AS value FROM cves_by_os('Helix OS')"),
        spark.sql("SELECT 'vendor_cve_count' AS function, 'helixor' AS name, CAST(n_cves AS STRING) AS value "
                  "FROM vendor_cve_count('helixor')"),
        spark.sql("SELECT 'cves_modified_between' AS function, cve_id AS name, "
                  "CAST(last_modified_date AS STRING) AS value FROM cves_modified_between("
                  "TIMESTAMP_NTZ'2020-10-10 00:00:00', TIMESTAMP_NTZ'2020-10-12 00:00:00')"),
    ]
    out = calls[0]
    for c in calls[1:]:
        out = out.unionByName(c)
    return out.select(F.col("function"), F.col("name"), F.col("value"))
