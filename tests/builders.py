"""Small hand-built input tables for tests (all names and texts are made up)."""

from __future__ import annotations

import datetime as dt
import json
import os

from vulnlake.schemas import NVD_ITEMS, OS_RULES, SUB_EVENTS, SUB_REQUESTS

V2 = dict(base_score=7.5, vector_string="AV:N/AC:L/Au:N/C:P/I:P/A:P", access_vector="NETWORK",
          access_complexity="LOW", authentication="NONE", confidentiality_impact="PARTIAL",
          integrity_impact="PARTIAL", availability_impact="PARTIAL", severity="HIGH",
          exploitability_score=10.0, impact_score=6.4)


def node(*uris, children=(), vulnerable=True):
    return {"operator": "OR", "children": list(children),
            "cpe_match": [{"vulnerable": vulnerable, "cpe23Uri": u} for u in uris]}


def item(cve_id, fetched_at, feed="nvdcve-1.1-2020", pos=0, modified="2020-01-02T00:00Z",
         description="Buffer overflow in widget", published="2020-01-01T00:00Z", v2=V2, v3=None,
         nodes=(), problemtypes=(("CWE-79",),), references=("https://ref.example/1",)):
    return {
        "feed": feed, "fetched_at": fetched_at, "item_pos": pos, "cve_id": cve_id,
        "assigner": "cna@vendor.example", "published_date": published, "last_modified_date": modified,
        "descriptions": [{"lang": "en", "value": description}] if description is not None else [],
        "problemtypes": [list(p) for p in problemtypes],
        "references": [{"url": u, "name": u, "refsource": "MISC", "tags": []} for u in references],
        "metric_v2": v2, "metric_v3": v3,
        "nodes": [json.dumps(n, separators=(",", ":")) for n in nodes],
    }


DEFAULT_RULES = [
    {"name": "Acme OS", "product_name": ["acme_os"], "vendor_name": ["acme"], "os_type": "nix"},
    {"name": "Acme OS LTS", "product_name": ["acme_os", "acme_os_lts"], "vendor_name": ["acme"], "os_type": "nix"},
]


def write_tables(spark, folder: str, items=(), rules=DEFAULT_RULES, requests=(), events=()) -> str:
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(list(items), NVD_ITEMS).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "nvd_items.parquet"))
    spark.createDataFrame(list(rules), OS_RULES).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "os_rules.parquet"))
    spark.createDataFrame(list(requests), SUB_REQUESTS).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "sub_requests.parquet"))
    spark.createDataFrame(list(events), SUB_EVENTS).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "sub_events.parquet"))
    return folder


def day(d: int, hour: int = 3) -> dt.datetime:
    return dt.datetime(2020, 10, d, hour, 0, 0)
