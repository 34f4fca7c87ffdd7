"""Reference SQL (DuckDB dialect) stating what the main jobs return.

These queries run over the raw input tables registered as views under their
own names. They are written independently of the Spark plans (plain SQL,
arrays from 1, no look-behind regexes) and serve as test oracles.
"""

# Shared common table expressions: normalised items, the merged CVE state,
# the inserting items and their per-entry product links.
CVE_STATE_CTES = r"""
WITH RECURSIVE
norm AS (
  SELECT feed, fetched_at, item_pos, cve_id,
    CAST(fetched_at AS DATE) AS fetch_date,
    CASE WHEN regexp_full_match(feed, 'nvdcve-1\.1-[0-9]{4}') THEN CAST(substr(feed, 12, 4) AS INTEGER)
         WHEN feed = 'nvdcve-1.1-recent' THEN 3000
         WHEN feed = 'nvdcve-1.1-modified' THEN 3001 END AS feed_rank,
    descriptions[1].value AS description,
    CASE WHEN regexp_full_match(published_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2})?Z')
         THEN coalesce(try_strptime(published_date, '%Y-%m-%dT%H:%MZ'),
                       try_strptime(published_date, '%Y-%m-%dT%H:%M:%SZ')) END AS published_date,
    CASE WHEN regexp_full_match(last_modified_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2})?Z')
         THEN coalesce(try_strptime(last_modified_date, '%Y-%m-%dT%H:%MZ'),
                       try_strptime(last_modified_date, '%Y-%m-%dT%H:%M:%SZ')) END AS last_modified_date,
    CASE WHEN len("references") > 0 THEN list_transform("references", lambda r: r.url) END AS reference_links,
    CASE WHEN metric_v2 IS NOT NULL THEN metric_v2.base_score
         WHEN metric_v3 IS NOT NULL THEN metric_v3.base_score ELSE 0.0 END AS cvss,
    CASE WHEN metric_v2 IS NOT NULL THEN metric_v2.exploitability_score ELSE metric_v3.exploitability_score END AS exploitability_score,
    CASE WHEN metric_v2 IS NOT NULL THEN metric_v2.impact_score ELSE metric_v3.impact_score END AS impact_score,
    CASE WHEN metric_v2 IS NOT NULL THEN metric_v2.severity ELSE metric_v3.base_severity END AS severity,
    CASE WHEN metric_v2 IS NOT NULL THEN metric_v2.access_vector ELSE metric_v3.attack_vector END AS cvss_access_vector,
    CASE WHEN metric_v2 IS NOT NULL THEN metric_v2.vector_string ELSE metric_v3.vector_string END AS cvss_vector_string,
    CASE WHEN metric_v2 IS NOT NULL THEN metric_v2.access_complexity ELSE metric_v3.attack_complexity END AS cvss_access_complexity,
    CASE WHEN metric_v2 IS NOT NULL THEN metric_v2.authentication WHEN metric_v3 IS NOT NULL THEN '-' END AS cvss_authentication,
    CASE WHEN metric_v2 IS NOT NULL THEN metric_v2.confidentiality_impact ELSE metric_v3.confidentiality_impact END AS cvss_confidentiality_impact,
    CASE WHEN metric_v2 IS NOT NULL THEN metric_v2.integrity_impact ELSE metric_v3.integrity_impact END AS cvss_integrity_impact,
    CASE WHEN metric_v2 IS NOT NULL THEN metric_v2.availability_impact ELSE metric_v3.availability_impact END AS cvss_availability_impact,
    (metric_v2 IS NOT NULL OR metric_v3 IS NOT NULL) AS has_block,
    problemtypes, nodes
  FROM nvd_items
),
classified AS (
  SELECT *,
    CASE WHEN cve_id IS NULL OR length(cve_id) = 0 OR length(cve_id) > 32 THEN 'null_id'
         WHEN description IS NULL THEN 'no_description'
         WHEN contains(description, '** REJECT ** DO NOT USE THIS CANDIDATE NUMBER.') THEN NULL
         WHEN published_date IS NULL THEN 'bad_published'
         WHEN has_block AND cvss IS NULL THEN 'null_cvss' END AS reason,
    contains(coalesce(description, ''), '** REJECT ** DO NOT USE THIS CANDIDATE NUMBER.') AS rejected
  FROM norm
),
valid AS (
  SELECT DISTINCT * EXCLUDE (reason, rejected, has_block) FROM classified WHERE reason IS NULL AND NOT rejected
),
ordered AS (
  SELECT *,
    row_number() OVER w AS rn,
    lag(CAST(last_modified_date AS DATE)) OVER w AS prev_day
  FROM valid
  WINDOW w AS (PARTITION BY cve_id ORDER BY fetch_date NULLS FIRST, feed_rank NULLS FIRST, item_pos NULLS FIRST,
                                            fetched_at NULLS FIRST, feed NULLS FIRST)
),
acted AS (
  SELECT *,
    CASE WHEN rn = 1 THEN 'insert'
         WHEN CAST(last_modified_date AS DATE) IS DISTINCT FROM prev_day THEN 'update'
         ELSE 'unchanged' END AS action
  FROM ordered
),
state AS (
  SELECT * EXCLUDE (back) FROM (
    SELECT *, row_number() OVER (PARTITION BY cve_id ORDER BY rn DESC) AS back
    FROM acted WHERE action <> 'unchanged') WHERE back = 1
),
walk(cve_id, depth, node) AS (
  SELECT cve_id, 0, CAST(unnest(nodes) AS JSON) FROM acted WHERE action = 'insert'
  UNION ALL
  SELECT w.cve_id, w.depth + 1, c.child
  FROM walk w, unnest(CAST(json_extract(w.node, '$.children') AS JSON[])) AS c(child)
),
entries AS (
  SELECT w.cve_id, w.depth, json_extract_string(m.entry, '$.cpe23Uri') AS uri
  FROM walk w, unnest(CAST(json_extract(w.node, '$.cpe_match') AS JSON[])) AS m(entry)
  WHERE json_extract_string(m.entry, '$.vulnerable') = 'true'
),
split AS (
  SELECT cve_id, list_transform(string_split(replace(uri, '\:', chr(1)), ':'), lambda p: replace(p, chr(1), '\:')) AS parts
  FROM entries
),
links AS (
  SELECT cve_id AS id_cve, parts[4] AS vendor, parts[5] AS product, parts[6] AS version
  FROM split WHERE len(parts) >= 6
),
rules AS (
  SELECT row_number() OVER () - 1 AS rule_pos, * FROM os_rules
),
rule_rows AS (
  SELECT DISTINCT r.rule_pos, r.name AS os_name, v.vendor, p.product, r.os_type
  FROM rules r, unnest(r.vendor_name) AS v(vendor), unnest(r.product_name) AS p(product)
),
tags AS (
  SELECT vendor, product, arg_min(os_name, rule_pos) AS os_name, arg_min(os_type, rule_pos) AS os_type
  FROM rule_rows WHERE (vendor, product) IN (SELECT (vendor, product) FROM links)
  GROUP BY vendor, product
)
"""

CVE_COLUMNS_SQL = """cve_id, description, cvss, CAST(published_date AS TIMESTAMP) AS published_date, reference_links,
  exploitability_score, impact_score, severity, cvss_access_vector, cvss_vector_string, cvss_access_complexity,
  cvss_authentication, cvss_confidentiality_impact, cvss_integrity_impact, cvss_availability_impact,
  CAST(last_modified_date AS TIMESTAMP) AS last_modified_date"""

CVE_STATE_SQL = CVE_STATE_CTES + f"SELECT {CVE_COLUMNS_SQL} FROM state"

PRODUCT_LINKS_SQL = CVE_STATE_CTES + "SELECT id_cve, vendor, product, version FROM links"

TOP_VENDORS_SQL = CVE_STATE_CTES + """
SELECT CAST(row_number() OVER (ORDER BY vulns DESC, vendor DESC) AS INTEGER) AS rank, vendor, vulns
FROM (SELECT vendor, CAST(count(DISTINCT id_cve) AS BIGINT) AS vulns FROM links GROUP BY vendor)
ORDER BY vulns DESC, vendor DESC LIMIT 10
"""

RESOLVED_VERSIONS_SQL = CVE_STATE_CTES + """
SELECT DISTINCT cve_id, feed, fetched_at, item_pos, CAST(last_modified_date AS DATE) AS modified_date, action
FROM acted
"""

QUARANTINE_SQL = CVE_STATE_CTES + """
SELECT feed, fetched_at, item_pos, cve_id, reason FROM classified WHERE reason IS NOT NULL
"""

OS_TAGS_SQL = CVE_STATE_CTES + "SELECT vendor, product, os_name, os_type FROM tags"

VENDOR_CVE_COUNTS_SQL = CVE_STATE_CTES + """
SELECT vendor, CAST(count(*) AS BIGINT) AS n_links, CAST(count(DISTINCT id_cve) AS BIGINT) AS n_cves
FROM links GROUP BY vendor
"""

CVES_BY_OS_SQL = CVE_STATE_CTES + """
SELECT DISTINCT t.os_name, l.id_cve AS cve_id FROM links l JOIN tags t USING (vendor, product)
"""

CVE_CWE_SQL = CVE_STATE_CTES + """
SELECT a.cve_id AS id_cve, v AS id_cwe FROM acted a, unnest(a.problemtypes[1]) AS t(v) WHERE a.action = 'insert'
"""

INGEST_REPORT_SQL = CVE_STATE_CTES + """,
per_key AS (
  SELECT feed, fetched_at, item_pos, CAST(fetched_at AS DATE) AS fetch_date, count(*) AS copies
  FROM nvd_items GROUP BY ALL
),
row_status AS (
  SELECT fetch_date, feed, feed AS f, fetched_at, item_pos,
    (reason IS NOT NULL OR rejected) AS skipped FROM classified
),
counts AS (
  SELECT CAST(fetched_at AS DATE) AS fetch_date, feed,
    CAST(count(*) AS BIGINT) AS items,
    CAST(count(*) FILTER (WHERE reason IS NOT NULL OR rejected) AS BIGINT) AS skipped
  FROM classified GROUP BY ALL
),
acts AS (
  SELECT fetch_date, feed,
    CAST(count(*) FILTER (WHERE action = 'insert') AS BIGINT) AS inserted,
    CAST(count(*) FILTER (WHERE action = 'update') AS BIGINT) AS updated
  FROM acted GROUP BY ALL
)
SELECT c.fetch_date, c.feed, c.items, c.skipped, coalesce(a.inserted, 0) AS inserted,
  coalesce(a.updated, 0) AS updated,
  c.items - c.skipped - coalesce(a.inserted, 0) - coalesce(a.updated, 0) AS unchanged,
  bool_or(coalesce(a.inserted, 0) + coalesce(a.updated, 0) > 0) OVER (PARTITION BY c.fetch_date) AS day_changed
FROM counts c LEFT JOIN acts a ON a.fetch_date = c.fetch_date AND a.feed = c.feed
"""

AS_OF_SQL = "TIMESTAMP '2020-10-19 12:00:00'"

INITIAL_STATE_CTES = CVE_STATE_CTES + """,
first_day AS (SELECT min(CAST(fetched_at AS DATE)) AS d FROM nvd_items),
initial AS (
  SELECT * FROM (
    SELECT v.*, row_number() OVER (PARTITION BY cve_id ORDER BY feed_rank NULLS FIRST, item_pos NULLS FIRST,
                                   fetched_at NULLS FIRST, feed NULLS FIRST) AS first_rn
    FROM valid v, first_day f WHERE v.fetch_date = f.d) WHERE first_rn = 1
)
"""

INITIAL_LOAD_SQL = INITIAL_STATE_CTES + f"SELECT {CVE_COLUMNS_SQL} FROM initial"

INSERT_NEW_SQL = INITIAL_STATE_CTES + f""",
later AS (
  SELECT * FROM (
    SELECT v.*, row_number() OVER (PARTITION BY cve_id ORDER BY fetch_date, feed_rank NULLS FIRST,
                                   item_pos NULLS FIRST, fetched_at NULLS FIRST, feed NULLS FIRST) AS k
    FROM valid v, first_day f WHERE v.fetch_date > f.d) WHERE k = 1
)
SELECT {CVE_COLUMNS_SQL} FROM initial
UNION ALL
SELECT {CVE_COLUMNS_SQL} FROM later WHERE cve_id NOT IN (SELECT cve_id FROM initial)
"""

UPDATE_CVES_SQL = INITIAL_STATE_CTES + f""",
last_day AS (SELECT max(CAST(fetched_at AS DATE)) AS d FROM nvd_items),
batch AS (
  SELECT * FROM (
    SELECT v.*, row_number() OVER (PARTITION BY cve_id ORDER BY feed_rank DESC NULLS LAST, item_pos DESC NULLS LAST,
                                   fetched_at DESC NULLS LAST, feed DESC NULLS LAST) AS k
    FROM valid v, last_day l WHERE v.fetch_date = l.d) WHERE k = 1
)
SELECT {CVE_COLUMNS_SQL} FROM initial WHERE cve_id NOT IN (SELECT cve_id FROM batch)
UNION ALL
SELECT {CVE_COLUMNS_SQL} FROM batch WHERE cve_id IN (SELECT cve_id FROM initial)
"""

UNION_FEEDS_SQL = CVE_STATE_CTES + """
SELECT feed, fetched_at, item_pos, cve_id, feed_rank,
  CAST(dense_rank() OVER (ORDER BY fetch_date, feed_rank NULLS FIRST, item_pos) AS BIGINT) AS seq
FROM norm
"""

FLATTEN_CONFIGURATIONS_SQL = r"""
WITH RECURSIVE walk(feed, fetched_at, item_pos, cve_id, depth, node) AS (
  SELECT feed, fetched_at, item_pos, cve_id, 0, CAST(unnest(nodes) AS JSON) FROM nvd_items
  UNION ALL
  SELECT w.feed, w.fetched_at, w.item_pos, w.cve_id, w.depth + 1, c.child
  FROM walk w, unnest(CAST(json_extract(w.node, '$.children') AS JSON[])) AS c(child)
)
SELECT w.feed, w.fetched_at, w.item_pos, w.cve_id, CAST(w.depth AS INTEGER) AS depth,
  json_extract_string(m.entry, '$.cpe23Uri') AS cpe23_uri
FROM walk w, unnest(CAST(json_extract(w.node, '$.cpe_match') AS JSON[])) AS m(entry)
WHERE json_extract_string(m.entry, '$.vulnerable') = 'true'
"""

TOP_CVES_SQL = CVE_STATE_CTES + f"""
SELECT CAST(row_number() OVER (ORDER BY cvss DESC, published_date DESC, cve_id DESC) AS INTEGER) AS rank,
  cve_id, cvss, CAST(published_date AS TIMESTAMP) AS published_date
FROM state
WHERE published_date >= TIMESTAMP '2020-10-12 00:00:00' AND published_date <= {AS_OF_SQL}
ORDER BY cvss DESC, published_date DESC, cve_id DESC LIMIT 10
"""

TOP_VENDORS_WEEKLY_SQL = CVE_STATE_CTES + f"""
SELECT CAST(row_number() OVER (ORDER BY vulns DESC, vendor DESC) AS INTEGER) AS rank, vendor, vulns
FROM (SELECT l.vendor, CAST(count(DISTINCT l.id_cve) AS BIGINT) AS vulns
      FROM links l JOIN state s ON s.cve_id = l.id_cve
      WHERE s.published_date >= TIMESTAMP '2020-10-12 00:00:00' AND s.published_date <= {AS_OF_SQL}
      GROUP BY l.vendor)
ORDER BY vulns DESC, vendor DESC LIMIT 10
"""

VENDOR_CVE_COUNTS_LAST_WEEK_SQL = CVE_STATE_CTES + """
SELECT v.vendor, CAST(count(w.id_cve) AS BIGINT) AS n_links, CAST(count(DISTINCT w.id_cve) AS BIGINT) AS n_cves
FROM (SELECT DISTINCT vendor FROM links) v
LEFT JOIN (SELECT l.* FROM links l JOIN state s ON s.cve_id = l.id_cve
           WHERE s.last_modified_date BETWEEN TIMESTAMP '2020-10-12 00:00:00' AND TIMESTAMP '2020-10-19 00:00:00') w
  ON w.vendor = v.vendor
GROUP BY v.vendor
"""

CATALOG_COUNTS_SQL = CVE_STATE_CTES + """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM state) AS n_cves,
  (SELECT CAST(count(DISTINCT vendor) AS BIGINT) FROM links) AS n_vendors,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT vendor, product FROM links)) AS n_products
"""

CVES_BY_VENDOR_SQL = CVE_STATE_CTES + "SELECT DISTINCT vendor, id_cve AS cve_id FROM links"

CVES_BY_PRODUCT_SQL = CVE_STATE_CTES + "SELECT DISTINCT vendor, product, id_cve AS cve_id FROM links"

CVSS_BANDS_SQL = CVE_STATE_CTES + """
SELECT cve_id, cvss,
  CAST(CASE WHEN cvss >= 9.5 THEN 4 WHEN cvss >= 8.0 THEN 3 WHEN cvss >= 6.6 THEN 2 ELSE 1 END AS INTEGER) AS band,
  CASE WHEN cvss = 0 THEN 'Not set' ELSE printf('%.1f', cvss) END AS label
FROM state
"""

FILTER_CVSS_SQL = CVE_STATE_CTES + """
SELECT 1 AS case_id, cve_id FROM state WHERE cvss > 9
UNION ALL SELECT 2, cve_id FROM state WHERE cvss < 2.5
UNION ALL SELECT 3, cve_id FROM state WHERE cvss = 7.9
UNION ALL SELECT 4, cve_id FROM state WHERE cvss = 0
"""

FILTER_PUBLISHED_SQL = CVE_STATE_CTES + """
SELECT 1 AS case_id, cve_id FROM state WHERE published_date >= TIMESTAMP '2020-10-12'
UNION ALL SELECT 2, cve_id FROM state WHERE published_date <= TIMESTAMP '2004-01-05'
UNION ALL SELECT 3, cve_id FROM state
  WHERE published_date BETWEEN TIMESTAMP '2019-01-01' AND TIMESTAMP '2019-01-31'
"""

FILTER_MODIFIED_SQL = CVE_STATE_CTES + """
SELECT 1 AS case_id, cve_id FROM state
  WHERE last_modified_date BETWEEN TIMESTAMP '2020-10-10' AND TIMESTAMP '2020-10-12'
UNION ALL SELECT 2, cve_id FROM state WHERE last_modified_date > TIMESTAMP '2020-10-18'
UNION ALL SELECT 3, cve_id FROM state WHERE last_modified_date < TIMESTAMP '2003-01-01'
"""

PAGE_CVES_SQL = CVE_STATE_CTES + """,
listed AS (
  SELECT cve_id, CAST(row_number() OVER (ORDER BY last_modified_date DESC NULLS FIRST,
                                          published_date DESC NULLS FIRST, cve_id DESC) AS BIGINT) AS pos,
    CAST(count(*) OVER () AS BIGINT) AS total
  FROM state
)
SELECT 1 AS case_id, pos, cve_id, total FROM listed WHERE pos BETWEEN 1 AND 10
UNION ALL SELECT 2, pos, cve_id, total FROM listed WHERE pos BETWEEN 81 AND 120
UNION ALL SELECT 3, pos, cve_id, total FROM listed WHERE pos BETWEEN 19999981 AND 20000000
"""

LOOKUP_BY_KEY_SQL = CVE_STATE_CTES + """,
keys AS (
  SELECT DISTINCT k FROM (SELECT cve_id AS k FROM nvd_items WHERE cve_id IS NOT NULL
                          UNION ALL SELECT lower(cve_id) FROM nvd_items WHERE cve_id IS NOT NULL)
)
SELECT keys.k AS key, s.cve_id, s.description, s.cvss FROM keys JOIN state s ON s.cve_id = keys.k
"""

SEARCH_VENDORS_SQL = CVE_STATE_CTES + """,
vendors AS (SELECT DISTINCT vendor FROM links),
hits AS (
  SELECT 'helix' AS keyword, vendor FROM vendors WHERE lower(vendor) LIKE '%helix%'
  UNION ALL SELECT 'LABS', vendor FROM vendors WHERE lower(vendor) LIKE '%labs%'
  UNION ALL SELECT 'soft', vendor FROM vendors WHERE lower(vendor) LIKE '%soft%'
  UNION ALL SELECT 'x_', vendor FROM vendors WHERE lower(vendor) LIKE '%x_%'
)
SELECT keyword, CAST(row_number() OVER (PARTITION BY keyword ORDER BY vendor) AS BIGINT) AS pos, vendor FROM hits
"""

CVE_SUMMARIES_SQL = CVE_STATE_CTES + """
SELECT cve_id, substr(description, 1, 250) AS summary, cve_id || ' - ' || substr(description, 1, 100) AS title,
  'impact-' || lower(cvss_confidentiality_impact) AS conf_class,
  'impact-' || lower(cvss_integrity_impact) AS integ_class,
  'impact-' || lower(cvss_availability_impact) AS avail_class,
  strftime(published_date, '%d-%m-%Y - %H:%M') AS published,
  strftime(last_modified_date, '%d-%m-%Y - %H:%M') AS modified
FROM state
"""

PRODUCTS_FOR_OS_SQL = CVE_STATE_CTES + "SELECT os_name, os_type, vendor, product FROM tags"

OS_FACETS_SQL = CVE_STATE_CTES + """
SELECT os_type, list_sort(list(DISTINCT os_name)) AS names FROM tags GROUP BY os_type
"""

READ_OS_RULES_SQL = CVE_STATE_CTES + """
SELECT CAST(rule_pos AS INTEGER) AS rule_pos, os_name, vendor, product, os_type FROM rule_rows
"""

CWE_TABLE_CTES = """
WITH cwe AS (
  SELECT 'CWE-' || id AS cwe_id, name, description FROM weakness_entries
  WHERE name IS NOT NULL AND description IS NOT NULL
  UNION ALL SELECT 'NVD-CWE-Other', 'NVD-CWE-Other', 'NVD''s other CWE'
  UNION ALL SELECT 'NVD-CWE-noinfo', 'NVD-CWE-noinfo', 'NVD''s no info CWE'
),
capec_rows AS (
  SELECT 'CAPEC-' || id AS capec_id, name,
    CASE WHEN description.paragraphs IS NOT NULL
         THEN array_to_string(list_filter(description.paragraphs, lambda p: p IS NOT NULL AND p <> ''), ' ')
         ELSE description.text END AS description,
    related_weaknesses
  FROM attack_patterns
),
capec AS (
  SELECT * FROM capec_rows WHERE capec_id IS NOT NULL AND name IS NOT NULL AND description IS NOT NULL
),
cwe_capec AS (
  SELECT 'CWE-' || w AS id_cwe, c.capec_id AS id_capec FROM capec c, unnest(c.related_weaknesses) AS t(w)
  WHERE 'CWE-' || w IN (SELECT cwe_id FROM cwe)
)
"""

READ_CWE_CATALOG_SQL = CWE_TABLE_CTES + "SELECT cwe_id, name, description FROM cwe"

EXTRACT_CWE_CAPEC_SQL = CWE_TABLE_CTES + "SELECT id_cwe, id_capec FROM cwe_capec"

CAPECS_FOR_CWES_SQL = CWE_TABLE_CTES + """
SELECT l.id_cwe AS cwe_id, c.capec_id, c.name FROM cwe_capec l JOIN capec c ON l.id_capec = c.capec_id
"""

CWE_DETAILS_SQL = CWE_TABLE_CTES + """
SELECT w.cwe_id, w.name, w.description,
  coalesce((SELECT list_sort(list(DISTINCT {'capec_id': c.capec_id, 'name': c.name}))
            FROM cwe_capec l JOIN capec c ON l.id_capec = c.capec_id WHERE l.id_cwe = w.cwe_id), []) AS patterns
FROM cwe w
"""

LIST_ORDER_SQL = "last_modified_date DESC NULLS FIRST, published_date DESC NULLS FIRST, cve_id DESC"

SEARCH_CVES_SQL = CVE_STATE_CTES + f""",
hits AS (
  SELECT 'overflow' AS keyword, cve_id, NULL::TIMESTAMP AS k1, NULL::TIMESTAMP AS k2 FROM state
    WHERE lower(description) LIKE '%overflow%'
  UNION ALL SELECT ' cve-2019-0007 ', cve_id, NULL, NULL FROM state WHERE cve_id = 'CVE-2019-0007'
  UNION ALL SELECT '.', cve_id, last_modified_date, published_date FROM state
  UNION ALL SELECT 'SQL_injection', cve_id, NULL, NULL FROM state WHERE lower(description) LIKE '%sql_injection%'
  UNION ALL SELECT '漏洞', cve_id, NULL, NULL FROM state WHERE lower(description) LIKE '%漏洞%'
  UNION ALL SELECT 'auth%bypass', cve_id, NULL, NULL FROM state WHERE lower(description) LIKE '%auth%bypass%'
)
SELECT keyword, CAST(row_number() OVER (PARTITION BY keyword ORDER BY k1 DESC NULLS FIRST, k2 DESC NULLS FIRST,
                                         cve_id DESC) AS BIGINT) AS pos, cve_id
FROM hits
"""

SEARCH_CWES_SQL = CWE_TABLE_CTES + """,
hits AS (
  SELECT 'tes' AS keyword, cwe_id FROM cwe WHERE lower(name) LIKE '%tes%' OR lower(description) LIKE '%tes%'
  UNION ALL SELECT 'Injection', cwe_id FROM cwe
    WHERE lower(name) LIKE '%injection%' OR lower(description) LIKE '%injection%'
  UNION ALL SELECT ' cwe-79', cwe_id FROM cwe WHERE cwe_id = 'CWE-79'
  UNION ALL SELECT 'NVD', cwe_id FROM cwe WHERE lower(name) LIKE '%nvd%' OR lower(description) LIKE '%nvd%'
  UNION ALL SELECT '100%', cwe_id FROM cwe WHERE lower(name) LIKE '%100%%' OR lower(description) LIKE '%100%%'
)
SELECT keyword, CAST(row_number() OVER (PARTITION BY keyword ORDER BY cwe_id DESC) AS BIGINT) AS pos, cwe_id
FROM hits
"""

CLASSIFY_KEYWORDS_SQL = r"""
WITH terms AS (
  SELECT DISTINCT term FROM (
    SELECT ' ' || lower(cve_id) || ' ' AS term FROM nvd_items WHERE cve_id IS NOT NULL
    UNION ALL SELECT unnest(flatten(problemtypes)) FROM nvd_items
    UNION ALL SELECT string_split(descriptions[1].value, ' ')[1] FROM nvd_items
  ) WHERE term IS NOT NULL
),
normed AS (
  SELECT term, upper(regexp_replace(term, '^[\t\n\x0B\f\r\x85\p{Z}]+|[\t\n\x0B\f\r\x85\p{Z}]+$', '', 'g')) AS norm FROM terms
)
SELECT term,
  CASE WHEN regexp_matches(norm, 'CVE-[0-9]{4}-[0-9]{4,7}') THEN 'cve'
       WHEN regexp_matches(norm, 'CWE-[0-9]{1,6}') THEN 'cwe' ELSE 'text' END AS kind,
  CASE WHEN regexp_matches(norm, 'CVE-[0-9]{4}-[0-9]{4,7}') THEN regexp_extract(norm, 'CVE-[0-9]{4}-[0-9]{4,7}')
       WHEN regexp_matches(norm, 'CWE-[0-9]{1,6}') THEN regexp_extract(norm, 'CWE-[0-9]{1,6}') END AS id
FROM normed
"""

SUGGEST_NAMES_SQL = CVE_STATE_CTES + """,
vendors AS (SELECT DISTINCT vendor FROM links),
typed AS (
  SELECT DISTINCT p AS prefix FROM vendors,
    unnest([substr(vendor, 1, 2), substr(vendor, 1, 3), substr(vendor, 1, 5),
            upper(substr(vendor, 1, 2)), upper(substr(vendor, 1, 3)), upper(substr(vendor, 1, 5))]) AS t(p)
)
SELECT t.prefix, v.vendor FROM typed t JOIN vendors v ON starts_with(lower(v.vendor), lower(t.prefix))
WHERE length(t.prefix) >= 3
"""

PAGE_VENDORS_SQL = CVE_STATE_CTES + """,
counts AS (
  SELECT vendor, CAST(count(*) AS BIGINT) AS n_links, CAST(count(DISTINCT id_cve) AS BIGINT) AS n_cves
  FROM links GROUP BY vendor
),
all_list AS (SELECT *, row_number() OVER (ORDER BY vendor) AS pos FROM counts),
soft_list AS (SELECT *, row_number() OVER (ORDER BY vendor) AS pos FROM counts WHERE lower(vendor) LIKE '%soft%')
SELECT 1 AS case_id, CAST(pos AS BIGINT) AS pos, vendor, n_links, n_cves FROM all_list WHERE pos BETWEEN 1 AND 10
UNION ALL SELECT 2, pos, vendor, n_links, n_cves FROM all_list WHERE pos BETWEEN 21 AND 40
UNION ALL SELECT 3, pos, vendor, n_links, n_cves FROM soft_list WHERE pos BETWEEN 1 AND 10
"""

PAGE_CWES_SQL = CWE_TABLE_CTES + """,
all_list AS (SELECT cwe_id, name, row_number() OVER (ORDER BY cwe_id) AS pos FROM cwe),
found AS (SELECT cwe_id, name, row_number() OVER (ORDER BY cwe_id DESC) AS pos FROM cwe
          WHERE lower(name) LIKE '%injection%' OR lower(description) LIKE '%injection%')
SELECT 1 AS case_id, CAST(pos AS BIGINT) AS pos, cwe_id, name FROM all_list WHERE pos BETWEEN 1 AND 20
UNION ALL SELECT 2, pos, cwe_id, name FROM all_list WHERE pos BETWEEN 161 AND 200
UNION ALL SELECT 3, pos, cwe_id, name FROM found WHERE pos BETWEEN 1 AND 10
UNION ALL SELECT 4, pos, cwe_id, name FROM all_list WHERE pos BETWEEN 19981 AND 20000
"""

PRODUCTS_FOR_VENDORS_SQL = CVE_STATE_CTES + "SELECT DISTINCT vendor, product FROM links"

CVES_IN_TOPLIST_SQL = CVE_STATE_CTES + f""",
top AS (
  SELECT cve_id FROM state
  WHERE published_date >= TIMESTAMP '2020-10-12 00:00:00' AND published_date <= {AS_OF_SQL}
  ORDER BY cvss DESC, published_date DESC, cve_id DESC LIMIT 10
)
SELECT {CVE_COLUMNS_SQL} FROM state WHERE cve_id IN (SELECT cve_id FROM top)
"""

CVES_FOR_ALL_OS_SQL = CVE_STATE_CTES + """,
sets AS (SELECT DISTINCT t.os_name AS name, l.id_cve AS cve_id FROM links l JOIN tags t USING (vendor, product)),
cases(case_id, names, mode) AS (VALUES
  (1, ['Helix OS'], 'all'), (2, ['Helix OS', 'Helix OS Server'], 'all'), (3, ['Helix OS', 'Helix OS Server'], 'any'),
  (4, ['Quill Linux', 'No Such OS'], 'all'), (5, ['Quill Linux', 'No Such OS'], 'any'),
  (6, ['Quill Linux', 'Quill Linux'], 'all')),
chosen AS (SELECT DISTINCT case_id, mode, unnest(names) AS name FROM cases),
wanted AS (SELECT case_id, count(*) AS n FROM chosen GROUP BY case_id)
SELECT c.case_id, s.cve_id FROM chosen c JOIN sets s ON s.name = c.name JOIN wanted w ON w.case_id = c.case_id
GROUP BY c.case_id, s.cve_id, c.mode, w.n
HAVING c.mode = 'any' OR count(DISTINCT s.name) = w.n
"""

CVES_FOR_ALL_VENDORS_SQL = CVE_STATE_CTES + """,
sets AS (SELECT DISTINCT vendor AS name, id_cve AS cve_id FROM links),
cases(case_id, names, mode) AS (VALUES
  (1, ['helixor'], 'all'), (2, ['helixor', 'orvanta'], 'all'), (3, ['helixor', 'orvanta'], 'any'),
  (4, ['helixor', 'Helixor'], 'all'), (5, ['quillon', 'tesserat', 'brankon'], 'any')),
chosen AS (SELECT DISTINCT case_id, mode, unnest(names) AS name FROM cases),
wanted AS (SELECT case_id, count(*) AS n FROM chosen GROUP BY case_id)
SELECT c.case_id, s.cve_id FROM chosen c JOIN sets s ON s.name = c.name JOIN wanted w ON w.case_id = c.case_id
GROUP BY c.case_id, s.cve_id, c.mode, w.n
HAVING c.mode = 'any' OR count(DISTINCT s.name) = w.n
"""

FILTER_CVES_SQL = CVE_STATE_CTES + f""",
by_os AS (SELECT DISTINCT t.os_name AS name, l.id_cve AS cve_id FROM links l JOIN tags t USING (vendor, product)),
by_vendor AS (SELECT DISTINCT vendor AS name, id_cve AS cve_id FROM links),
matched AS (
  SELECT 1 AS case_id, * FROM state WHERE published_date >= TIMESTAMP '2020-01-01' AND cvss > 7
    AND cve_id IN (SELECT cve_id FROM by_os WHERE name = 'Helix OS')
    AND cve_id IN (SELECT cve_id FROM by_vendor WHERE name = 'helixor')
  UNION ALL SELECT 2, * FROM state
    WHERE cve_id IN (SELECT cve_id FROM by_vendor WHERE name = 'helixor')
      AND cve_id IN (SELECT cve_id FROM by_vendor WHERE name = 'orvanta')
  UNION ALL SELECT 3, * FROM state
    WHERE cve_id IN (SELECT cve_id FROM by_os WHERE name IN ('Quill Linux', 'Quill Linux LTS'))
)
SELECT case_id, CAST(row_number() OVER (PARTITION BY case_id ORDER BY {LIST_ORDER_SQL}) AS BIGINT) AS pos, cve_id
FROM matched
"""

CVE_LIST_PAGE_SQL = CVE_STATE_CTES + f""",
by_os AS (SELECT DISTINCT t.os_name AS name, l.id_cve AS cve_id FROM links l JOIN tags t USING (vendor, product)),
by_vendor AS (SELECT DISTINCT vendor AS name, id_cve AS cve_id FROM links),
decorated AS (
  SELECT *, substr(description, 1, 250) AS summary,
    CAST(CASE WHEN cvss >= 9.5 THEN 4 WHEN cvss >= 8.0 THEN 3 WHEN cvss >= 6.6 THEN 2 ELSE 1 END AS INTEGER) AS band,
    CASE WHEN cvss = 0 THEN 'Not set' ELSE printf('%.1f', cvss) END AS label FROM state
),
l1 AS (SELECT *, row_number() OVER (ORDER BY cve_id DESC) AS pos, count(*) OVER () AS total FROM decorated
       WHERE lower(description) LIKE '%overflow%'),
l2 AS (SELECT *, row_number() OVER (ORDER BY {LIST_ORDER_SQL}) AS pos, count(*) OVER () AS total FROM decorated
       WHERE published_date >= TIMESTAMP '2020-01-01' AND cvss > 7
         AND cve_id IN (SELECT cve_id FROM by_os WHERE name = 'Helix OS')
         AND cve_id IN (SELECT cve_id FROM by_vendor WHERE name = 'helixor')),
l3 AS (SELECT *, row_number() OVER (ORDER BY {LIST_ORDER_SQL}) AS pos, count(*) OVER () AS total FROM decorated)
SELECT 1 AS case_id, CAST(pos AS BIGINT) AS pos, cve_id, summary, band, label, CAST(total AS BIGINT) AS total
  FROM l1 WHERE pos BETWEEN 1 AND 10
UNION ALL SELECT 2, pos, cve_id, summary, band, label, total FROM l2 WHERE pos BETWEEN 1 AND 20
UNION ALL SELECT 3, pos, cve_id, summary, band, label, total FROM l3 WHERE pos BETWEEN 11 AND 20
UNION ALL SELECT 4, pos, cve_id, summary, band, label, total FROM l1 WHERE pos BETWEEN 11 AND 20
"""

CWES_FOR_CVES_SQL = CVE_STATE_CTES + ", " + CWE_TABLE_CTES.replace("WITH cwe AS", "cwe AS", 1) + """
SELECT a.cve_id, w.cwe_id, w.name, w.description
FROM acted a, unnest(a.problemtypes[1]) AS t(v) JOIN cwe w ON w.cwe_id = t.v
WHERE a.action = 'insert'
"""

PACK_UNPACK_LISTS_SQL = CVE_STATE_CTES + ", " + CWE_TABLE_CTES.replace("WITH cwe AS", "cwe AS", 1) + """,
capec_lists AS (
  SELECT 'CAPEC-' || id AS capec_id,
    coalesce(prerequisites, ['no']) AS prerequisites,
    CASE WHEN mitigations IS NULL THEN ['no'] ELSE list_filter(list_transform(mitigations, lambda m:
      CASE WHEN m.paragraphs IS NOT NULL
           THEN array_to_string(list_filter(m.paragraphs, lambda p: p IS NOT NULL AND p <> ''), ' ')
           ELSE m.text END), lambda x: x IS NOT NULL AND x <> '') END AS mitigations
  FROM attack_patterns WHERE 'CAPEC-' || id IN (SELECT capec_id FROM capec)
),
lists AS (
  SELECT 'reference_links' AS kind, cve_id AS owner_id, reference_links AS items FROM state
  UNION ALL SELECT 'prerequisites', capec_id, prerequisites FROM capec_lists
  UNION ALL SELECT 'mitigations', capec_id, mitigations FROM capec_lists
),
packed AS (
  SELECT kind, owner_id, CASE WHEN len(items) > 0 THEN array_to_string(items, '|') END AS packed FROM lists
)
SELECT kind, owner_id, packed, string_split(packed, '|') AS unpacked FROM packed
"""

FLATTEN_CVES_SQL = CVE_STATE_CTES + """
SELECT feed, fetched_at, item_pos, cve_id, description, CAST(published_date AS TIMESTAMP) AS published_date,
  CAST(last_modified_date AS TIMESTAMP) AS last_modified_date, reference_links FROM norm
"""

DROP_REJECTED_SQL = """
SELECT feed, fetched_at, item_pos, cve_id FROM nvd_items
WHERE NOT contains(coalesce(descriptions[1].value, ''), '** REJECT ** DO NOT USE THIS CANDIDATE NUMBER.')
"""

SELECT_CVSS_SQL = CVE_STATE_CTES + """
SELECT feed, fetched_at, item_pos, cvss, exploitability_score, impact_score, severity, cvss_access_vector,
  cvss_vector_string, cvss_access_complexity, cvss_authentication, cvss_confidentiality_impact,
  cvss_integrity_impact, cvss_availability_impact FROM norm
"""

PARSE_FEED_TIMESTAMPS_SQL = CVE_STATE_CTES + """
SELECT feed, fetched_at, item_pos, CAST(published_date AS TIMESTAMP) AS published_date,
  CAST(last_modified_date AS TIMESTAMP) AS last_modified_date FROM norm
"""

PARSE_CPES_SQL = r"""
WITH RECURSIVE walk(node) AS (
  SELECT CAST(unnest(nodes) AS JSON) FROM nvd_items
  UNION ALL
  SELECT c.child FROM walk w, unnest(CAST(json_extract(w.node, '$.children') AS JSON[])) AS c(child)
),
uris AS (
  SELECT DISTINCT json_extract_string(m.entry, '$.cpe23Uri') AS uri
  FROM walk w, unnest(CAST(json_extract(w.node, '$.cpe_match') AS JSON[])) AS m(entry)
  WHERE json_extract_string(m.entry, '$.vulnerable') = 'true'
),
split AS (
  SELECT uri, list_transform(string_split(replace(uri, '\:', chr(1)), ':'), lambda p: replace(p, chr(1), '\:')) AS parts
  FROM uris
)
SELECT uri AS cpe23_uri, parts[4] AS vendor, parts[5] AS product, parts[6] AS version FROM split WHERE len(parts) >= 6
"""

READ_CAPEC_CATALOG_SQL = """
SELECT 'CAPEC-' || id AS capec_id, name,
  CASE WHEN description.paragraphs IS NOT NULL
       THEN array_to_string(list_filter(description.paragraphs, lambda p: p IS NOT NULL AND p <> ''), ' ')
       ELSE description.text END AS description,
  coalesce(prerequisites, ['no']) AS prerequisites,
  CASE WHEN mitigations IS NULL THEN ['no'] ELSE list_filter(list_transform(mitigations, lambda m:
    CASE WHEN m.paragraphs IS NOT NULL
         THEN array_to_string(list_filter(m.paragraphs, lambda p: p IS NOT NULL AND p <> ''), ' ')
         ELSE m.text END), lambda x: x IS NOT NULL AND x <> '') END AS mitigations
FROM attack_patterns
WHERE id IS NOT NULL AND name IS NOT NULL
  AND (CASE WHEN description.paragraphs IS NOT NULL THEN '' ELSE description.text END) IS NOT NULL
"""

EXPORT_CATALOG_JSON_SQL = CVE_STATE_CTES + """
SELECT vendor, list_sort(list(DISTINCT product)) AS products FROM links GROUP BY vendor
"""

CVE_DETAILS_SQL = CVE_STATE_CTES + ", " + CWE_TABLE_CTES.replace("WITH cwe AS", "cwe AS", 1) + """,
cve_cwes AS (
  SELECT DISTINCT a.cve_id, w.cwe_id FROM acted a, unnest(a.problemtypes[1]) AS t(v) JOIN cwe w ON w.cwe_id = t.v
  WHERE a.action = 'insert'
),
cve_capecs AS (
  SELECT DISTINCT x.cve_id, c.capec_id FROM cve_cwes x JOIN cwe_capec l ON l.id_cwe = x.cwe_id
  JOIN capec c ON c.capec_id = l.id_capec
),
prods AS (SELECT DISTINCT id_cve AS cve_id, vendor, product, version FROM links),
oses AS (SELECT DISTINCT p.cve_id, t.os_name FROM prods p JOIN tags t USING (vendor, product))
SELECT s.cve_id,
  coalesce((SELECT list_sort(list(cwe_id)) FROM cve_cwes x WHERE x.cve_id = s.cve_id), []) AS cwes,
  coalesce((SELECT list_sort(list(capec_id)) FROM cve_capecs x WHERE x.cve_id = s.cve_id), []) AS capecs,
  coalesce((SELECT list_sort(list({'vendor': vendor, 'product': product, 'version': version}))
            FROM prods p WHERE p.cve_id = s.cve_id), []) AS products,
  coalesce((SELECT list_sort(list(os_name)) FROM oses o WHERE o.cve_id = s.cve_id), []) AS os_names
FROM state s
"""

CVE_HISTORY_SQL = CVE_STATE_CTES + """
SELECT cve_id, CAST(row_number() OVER (PARTITION BY cve_id ORDER BY rn) AS INTEGER) AS version_no, action, feed,
  fetched_at, item_pos, CAST(last_modified_date AS TIMESTAMP) AS last_modified_date, cvss, description
FROM acted WHERE action <> 'unchanged'
"""

YEARLY_STATISTICS_SQL = CVE_STATE_CTES + """,
typed AS (
  SELECT s.cve_id, year(s.published_date) AS year, s.cvss,
         CASE WHEN s.cvss >= 9.5 THEN 4 WHEN s.cvss >= 8.0 THEN 3 WHEN s.cvss >= 6.6 THEN 2 ELSE 1 END AS band,
         coalesce(t.os_type, 'none') AS os_type
  FROM state s LEFT JOIN links l ON l.id_cve = s.cve_id LEFT JOIN tags t USING (vendor, product)
),
proper AS (
  SELECT * FROM typed t WHERE os_type <> 'none' OR NOT EXISTS (
    SELECT 1 FROM typed o WHERE o.cve_id = t.cve_id AND o.os_type <> 'none')
),
cells AS (
  SELECT y.year, o.os_type, b.band
  FROM (SELECT DISTINCT year FROM proper UNION ALL SELECT NULL) y,
       (SELECT DISTINCT os_type FROM proper UNION ALL SELECT NULL) o,
       (SELECT DISTINCT band FROM proper UNION ALL SELECT NULL) b
),
members AS (
  SELECT DISTINCT c.year, c.os_type, c.band, p.cve_id, p.cvss
  FROM cells c JOIN proper p ON coalesce(c.year, p.year) = p.year AND coalesce(c.os_type, p.os_type) = p.os_type
                            AND coalesce(c.band, p.band) = p.band
)
SELECT year, os_type, band, count(*) AS n_cves, avg(cvss) FILTER (cvss > 0) AS mean_cvss
FROM members GROUP BY year, os_type, band"""

_COMPARED_COLUMNS = [
    "cvss", "cvss_access_complexity", "cvss_access_vector", "cvss_authentication", "cvss_availability_impact",
    "cvss_confidentiality_impact", "cvss_integrity_impact", "cvss_vector_string", "description", "exploitability_score",
    "impact_score", "last_modified_date", "published_date", "reference_links", "severity"]

REPAIR_CATALOG_SQL = CVE_STATE_CTES + f""",
newest AS (
  SELECT * FROM classified WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY cve_id ORDER BY last_modified_date DESC NULLS LAST, fetch_date DESC,
                             feed_rank DESC NULLS LAST, item_pos DESC, fetched_at DESC, feed DESC) = 1
),
compared AS (
  SELECT s.cve_id, n.rejected, s.last_modified_date AS stored_modified, n.last_modified_date AS newest_modified,
    CASE WHEN n.rejected THEN [] ELSE list_filter([{", ".join(
        f"CASE WHEN s.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in _COMPARED_COLUMNS)}], lambda x: x IS NOT NULL) END AS changed
  FROM state s JOIN newest n USING (cve_id)
)
SELECT cve_id, CASE WHEN rejected THEN 'withdrawn' ELSE 'outdated' END AS status, changed,
       CAST(stored_modified AS TIMESTAMP), CAST(newest_modified AS TIMESTAMP)
FROM compared WHERE rejected OR len(changed) > 0"""
