"""Explicit schemas: raw inputs and the catalogue tables we publish."""

from pyspark.sql import types as T

S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()
TS = T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


METRIC_V2 = _struct(
    ("base_score", D), ("vector_string", S), ("access_vector", S), ("access_complexity", S),
    ("authentication", S), ("confidentiality_impact", S), ("integrity_impact", S),
    ("availability_impact", S), ("severity", S), ("exploitability_score", D), ("impact_score", D),
)
METRIC_V3 = _struct(
    ("base_score", D), ("base_severity", S), ("vector_string", S), ("attack_vector", S),
    ("attack_complexity", S), ("privileges_required", S), ("user_interaction", S), ("scope", S),
    ("confidentiality_impact", S), ("integrity_impact", S), ("availability_impact", S),
    ("exploitability_score", D), ("impact_score", D),
)

# One row per item of a fetched feed document.
NVD_ITEMS = _struct(
    ("feed", S), ("fetched_at", TS), ("item_pos", L), ("cve_id", S), ("assigner", S),
    ("published_date", S), ("last_modified_date", S),
    ("descriptions", T.ArrayType(_struct(("lang", S), ("value", S)))),
    ("problemtypes", T.ArrayType(T.ArrayType(S))),
    ("references", T.ArrayType(_struct(("url", S), ("name", S), ("refsource", S), ("tags", T.ArrayType(S))))),
    ("metric_v2", METRIC_V2), ("metric_v3", METRIC_V3),
    ("nodes", T.ArrayType(S)),
)

RICH_TEXT = _struct(("text", S), ("paragraphs", T.ArrayType(S)))

WEAKNESS_ENTRIES = _struct(("id", S), ("name", S), ("description", S), ("extended_description", S), ("status", S))

ATTACK_PATTERNS = _struct(
    ("id", S), ("name", S), ("description", RICH_TEXT), ("prerequisites", T.ArrayType(S)),
    ("mitigations", T.ArrayType(RICH_TEXT)), ("related_weaknesses", T.ArrayType(S)), ("status", S),
)

OS_RULES = _struct(("name", S), ("product_name", T.ArrayType(S)), ("vendor_name", T.ArrayType(S)), ("os_type", S))

SUB_REQUESTS = _struct(
    ("request_id", L), ("submitted_at", TS), ("email", S), ("regex", S), ("cvss", D),
    ("os_names", T.ArrayType(S)),
    ("targets", T.ArrayType(_struct(("vendor", S), ("product", S), ("cvss", D)))),
)

SUB_EVENTS = _struct(
    ("event_id", L), ("request_id", L), ("email", S), ("kind", S), ("target_pos", I),
    ("issued_at", TS), ("occurred_at", TS),
)

RAW_TABLES = {
    "nvd_items": NVD_ITEMS,
    "weakness_entries": WEAKNESS_ENTRIES,
    "attack_patterns": ATTACK_PATTERNS,
    "os_rules": OS_RULES,
    "sub_requests": SUB_REQUESTS,
    "sub_events": SUB_EVENTS,
}

# The CVE table: key first, then the 15 columns an update replaces.
CVE_COLUMNS = [
    "cve_id", "description", "cvss", "published_date", "reference_links", "exploitability_score",
    "impact_score", "severity", "cvss_access_vector", "cvss_vector_string", "cvss_access_complexity",
    "cvss_authentication", "cvss_confidentiality_impact", "cvss_integrity_impact",
    "cvss_availability_impact", "last_modified_date",
]
CVSS_DETAIL_COLUMNS = [
    "exploitability_score", "impact_score", "severity", "cvss_access_vector", "cvss_vector_string",
    "cvss_access_complexity", "cvss_authentication", "cvss_confidentiality_impact",
    "cvss_integrity_impact", "cvss_availability_impact",
]
ITEM_KEY = ["feed", "fetched_at", "item_pos"]
