"""Subscriptions: request validation, users, expansion, confirmation,
unsubscription, matching against changed CVEs and per-user digests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlake.functions.display import NOT_SET, one_decimal
from vulnlake.operators.alerts import match_users, matches_pattern, with_patterns
from vulnlake.operators.merge import MERGE_ORDER
from vulnlake.operators.sizing import hinted, is_small

# Form rules.
MAX_EMAIL_LENGTH = 64
MAX_TARGETS = 10
EMAIL_PATTERN = r"(?U)^[^\s@]+@[^\s@]+\.[^\s@]+$"
POSIX_CLASS = r"\[:[A-Za-z]+:\]"
CONFIRM_WINDOW_HOURS = 48
ANY_TEXT = "."
SCOPES = ("vendor_or_product", "product")
NULL_THRESHOLDS = ("never", "any")

SUBSCRIPTION_COLUMNS = ["email", "vendor", "product", "cvss", "regex", "created_at", "confirmed",
                        "request_id", "target_pos"]


def trimmed(col: Column) -> Column:
    """Surrounding white space removed."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def regex_compiles(col: Column) -> Column:
    """True when the JVM regex engine accepts the pattern (checked without failing the job)."""
    return F.call_function("try_reflect", F.lit("java.util.regex.Pattern"), F.lit("compile"), col).isNotNull()


def validate_requests(requests: DataFrame, max_targets: int = MAX_TARGETS) -> DataFrame:
    """Every request with ``reason`` (first failing form rule, null when valid) and ``valid``."""
    email = trimmed(F.col("email"))
    n_os, n_targets = F.size("os_names"), F.size("targets")
    regex = F.col("regex")
    bad_email = (F.col("email").isNull() | (F.length(email) < 1) | (F.length(email) > MAX_EMAIL_LENGTH)
                 | ~email.rlike(EMAIL_PATTERN))
    has_regex = regex.isNotNull() & (regex != "")
    bad_regex = has_regex & (~regex_compiles(regex) | regex.rlike(POSIX_CLASS))
    reason = (F.when(bad_email, "bad_email")
              .when((n_os > 0) & F.col("cvss").isNull(), "os_without_threshold")
              .when(F.col("cvss").isNotNull() & (n_os == 0), "threshold_without_os")
              .when((n_os == 0) & (n_targets == 0), "nothing_chosen")
              .when(n_targets > max_targets, "too_many_targets")
              .when(bad_regex, "bad_regex"))
    return requests.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def valid_requests(checked: DataFrame) -> DataFrame:
    """Valid requests with the e-mail trimmed and an empty pattern meaning 'anything'."""
    regex = F.when(F.col("regex").isNull() | (F.col("regex") == ""), F.lit(ANY_TEXT)).otherwise(F.col("regex"))
    return (checked.filter("valid")
            .withColumn("email", trimmed(F.col("email")))
            .withColumn("regex", regex))


def register_users(valid: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One user per exact (trimmed) address, created at its earliest valid request.

    Users already stored keep their row and creation time.
    """
    fresh = valid.groupBy("email").agg(F.min("submitted_at").alias("created_at"))
    if existing is None:
        return fresh
    new = fresh.join(existing.select("email"), "email", "left_anti")
    return existing.select("email", "created_at").unionByName(new)


def expand_requests(valid: DataFrame, tags: DataFrame, vendors: DataFrame, products: DataFrame,
                    small: bool = True) -> DataFrame:
    """Valid requests -> unconfirmed subscriptions.

    One row per product tagged with each chosen OS (at the request's
    threshold) and one per vendor target whose vendor, and product if given,
    exist in the catalogue (a missing product makes it vendor-wide). Rows
    with a product are kept once per (email, vendor, product): the first by
    submission time, request id, OS rows before targets, then target position.
    """
    base = valid.select("request_id", "submitted_at", "email", "regex", "cvss", "os_names", "targets")
    os_rows = (base.select("request_id", "submitted_at", "email", "regex", "cvss",
                           F.explode(F.array_distinct("os_names")).alias("os_name"))
               .join(hinted(tags.select("os_name", "vendor", "product"), small), "os_name")
               .select("request_id", "submitted_at", "email", "regex", "cvss", "vendor", "product",
                       F.lit(None).cast("int").alias("target_pos")))
    targets = (base.select("request_id", "submitted_at", "email", "regex",
                           F.posexplode("targets").alias("target_pos", "t"))
               .select("request_id", "submitted_at", "email", "regex", F.col("t.cvss").alias("cvss"),
                       F.col("t.vendor").alias("vendor"), F.col("t.product").alias("product"),
                       F.col("target_pos").cast("int").alias("target_pos"))
               .join(vendors.select("vendor"), "vendor", "left_semi"))
    vendor_wide = targets.filter(F.col("product").isNull())
    product_targets = (targets.filter(F.col("product").isNotNull())
                       .join(products.select("vendor", "product"), ["vendor", "product"], "left_semi"))
    with_product = os_rows.unionByName(product_targets).withColumn(
        "_from_target", F.col("target_pos").isNotNull())
    payload = ["cvss", "regex", "submitted_at", "request_id", "target_pos"]
    order = F.struct("submitted_at", "request_id", "_from_target", "target_pos")
    firsts = (with_product.groupBy("email", "vendor", "product")
              .agg(F.min_by(F.struct(*payload), order).alias("_f"))
              .select("email", "vendor", "product", *[F.col("_f")[c].alias(c) for c in payload]))
    rows = firsts.unionByName(vendor_wide.select(*firsts.columns))
    return rows.select("email", "vendor", "product", "cvss", "regex",
                       F.col("submitted_at").alias("created_at"), F.lit(False).alias("confirmed"),
                       "request_id", "target_pos")


def confirm_subscriptions(rows: DataFrame, events: DataFrame,
                          window_hours: int = CONFIRM_WINDOW_HOURS) -> DataFrame:
    """Confirm the rows of a request when its owner clicked the link in time.

    Only the exact (trimmed) address the rows belong to counts; expired clicks,
    other users' addresses, null addresses and unknown requests change
    nothing. Idempotent: applying the events twice gives the same rows.
    """
    in_time = F.col("occurred_at") <= F.col("issued_at") + F.expr(f"INTERVAL {int(window_hours)} HOURS")
    clicks = (events.filter((F.col("kind") == "confirm") & in_time)
              .select("request_id", trimmed(F.col("email")).alias("email"))
              .filter(F.col("email").isNotNull()).distinct()
              .withColumn("_hit", F.lit(True)))
    return (rows.join(clicks, ["request_id", "email"], "left")
            .withColumn("confirmed", F.col("confirmed") | F.coalesce(F.col("_hit"), F.lit(False)))
            .drop("_hit")
            .select(*rows.columns))


def unsubscribe(rows: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply unsubscribe clicks to the owner's own rows.

    A click without a target position removes every row of its request, one
    with a position removes that target's row. Returns (remaining rows,
    removed rows with ``user_deleted`` set when the address has nothing left).
    """
    clicks = (events.filter(F.col("kind") == "unsubscribe")
              .select("request_id", trimmed(F.col("email")).alias("email"), "target_pos")
              .filter(F.col("email").isNotNull()))
    whole = clicks.filter(F.col("target_pos").isNull()).select("request_id", "email").distinct() \
        .withColumn("_all", F.lit(True))
    single = clicks.filter(F.col("target_pos").isNotNull()).distinct().withColumn("_one", F.lit(True))
    marked = (rows.join(whole, ["request_id", "email"], "left")
              .join(single, ["request_id", "email", "target_pos"], "left")
              .withColumn("_gone", F.coalesce("_all", F.lit(False)) | F.coalesce("_one", F.lit(False)))
              .drop("_all", "_one"))
    remaining = marked.filter(~F.col("_gone")).select(*rows.columns)
    left = remaining.select("email").distinct().withColumn("_kept", F.lit(True))
    removed = (marked.filter("_gone").drop("_gone")
               .join(left, "email", "left")
               .withColumn("user_deleted", F.col("_kept").isNull())
               .drop("_kept"))
    return remaining, removed


def remaining_users(users: DataFrame, removed: DataFrame) -> DataFrame:
    """Users minus those whose own unsubscribe removed their last subscription."""
    gone = removed.filter("user_deleted").select("email").distinct()
    return users.join(gone, "email", "left_anti")


def list_subscriptions(subs: DataFrame) -> DataFrame:
    """Confirmed subscriptions with display labels ('Not set' for missing values)."""
    return (subs.filter("confirmed")
            .select("email", "vendor",
                    F.coalesce(F.col("product"), F.lit(NOT_SET)).alias("product_label"),
                    F.when(F.col("cvss").isNull(), F.lit(NOT_SET)).otherwise(one_decimal(F.col("cvss")))
                    .alias("cvss_label"),
                    "request_id", "target_pos"))


def changed_within_day(state: DataFrame, as_of: dt.datetime) -> DataFrame:
    col = F.col("last_modified_date")
    lo, hi = F.lit(as_of - dt.timedelta(days=1)).cast("timestamp_ntz"), F.lit(as_of).cast("timestamp_ntz")
    return state.filter((col > lo) & (col <= hi))


def match_changes(live: DataFrame, changes: DataFrame, links: DataFrame, scope: str = "vendor_or_product",
                  null_threshold: str = "never") -> DataFrame:
    """Theta join of subscriptions and changed CVEs, written as equi-joins.

    ``changes`` holds cve_id, description, cvss, last_modified_date. A pair matches when the CVE links to the subscription's
    vendor (``scope="vendor_or_product"``: a product subscription covers its
    whole vendor) or, with ``scope="product"``, to its product; the score
    reaches the threshold (a null threshold never matches unless
    ``null_threshold="any"``); and the pattern matches the description.
    Changes are reduced to (vendor[, product], cve) keys with their highest score
    before the join. Descriptions are attached, and patterns run, only for pairs
    whose score suffices.
    """
    if scope not in SCOPES or null_threshold not in NULL_THRESHOLDS:
        raise ValueError("unknown scope or null_threshold")
    cve_cols = ["cve_id", "description", F.col("cvss").alias("cve_cvss"), "last_modified_date"]
    chg = changes.select(*cve_cols)

    def score_ok(score: str) -> Column:
        reached = F.coalesce(F.col(score) >= F.col("cvss"), F.lit(False))
        return reached | F.col("cvss").isNull() if null_threshold == "any" else reached

    def touched(*names: str) -> DataFrame:
        return scored.groupBy(*names, "cve_id").agg(F.max("top_cvss").alias("top_cvss"))

    tops = chg.groupBy(F.col("cve_id").alias("id_cve")).agg(F.max("cve_cvss").alias("top_cvss"))
    scored = links.select("id_cve", "vendor", "product").join(tops, "id_cve").withColumnRenamed("id_cve", "cve_id")
    subs = live.select("email", "request_id", "target_pos", "vendor", "product", "cvss", "regex", "created_at")
    if scope == "vendor_or_product":
        pairs = subs.join(touched("vendor"), "vendor")
    else:
        pairs = (subs.filter(F.col("product").isNull()).join(touched("vendor"), "vendor")
                 .unionByName(subs.filter(F.col("product").isNotNull())
                              .join(touched("vendor", "product"), ["vendor", "product"])))
    joined = pairs.filter(score_ok("top_cvss")).drop("top_cvss").join(chg, "cve_id")
    return (joined.filter(score_ok("cve_cvss") & matches_pattern())
            .withColumnRenamed("cvss", "threshold").withColumnRenamed("cve_cvss", "cvss"))


def match_subscriptions(live: DataFrame, state: DataFrame, links: DataFrame, as_of: dt.datetime,
                        scope: str = "vendor_or_product", null_threshold: str = "never") -> DataFrame:
    """Live subscriptions x CVEs modified in the day before as_of (as_of included)."""
    return match_changes(live, changed_within_day(state, as_of), links, scope, null_threshold)


def dedupe_alerts(changes: DataFrame, live: DataFrame, links: DataFrame) -> DataFrame:
    """One alert per user and changed CVE (one row each), labelled by the winning subscription."""
    found = with_patterns(changes.select("cve_id", "description", "cvss", "last_modified_date"), live, links)
    events = found.select("cve_id", "description", "last_modified_date", F.array(F.struct("cvss", "patterns")).alias("changes"))
    return match_users(events, live, links, F.col).select(
        "email", "cve_id", "change.label.vendor", "change.label.product", "description", "change.cvss", "last_modified_date")


def digest_item() -> Column:
    """An alert as a digest lists it, with its page link."""
    return F.struct("cve_id", "vendor", "product", "description", "cvss",
                    F.concat(F.lit("/cve/"), F.col("cve_id")).alias("link"))


def with_texts(alerts: DataFrame, changes: DataFrame) -> DataFrame:
    """The alerts gathered by user, with the descriptions of ``changes`` (one row per CVE).

    A description repeats for every user who is told of it, so alerts move without it and get it
    back where they are gathered. Only where there are too many changes to send to every task do
    alerts carry their own.
    """
    texts = changes.select("cve_id", "description")
    if not is_small(texts):
        return alerts
    tasks = int(alerts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return alerts.drop("description").repartition(tasks, "email").join(F.broadcast(texts), "cve_id")


def user_digests(alerts: DataFrame, changes: DataFrame) -> DataFrame:
    """One digest per user with alerts for ``changes``, sorted by cve_id."""
    return (with_texts(alerts, changes).groupBy("email")
            .agg(F.count(F.lit(1)).alias("n_alerts"), F.array_sort(F.collect_list(digest_item())).alias("alerts")))


def alerting_changes(versions: DataFrame) -> DataFrame:
    """Inserts and updates whose modification lies in the day before their fetch."""
    lmd, fetched = F.col("last_modified_date"), F.col("fetched_at")
    return versions.filter(F.col("action").isin("insert", "update")
                           & (lmd > fetched - F.expr("INTERVAL 1 DAY")) & (lmd <= fetched))


def changes_in_order(changes: DataFrame, live: DataFrame, links: DataFrame, keys: list[str], *more: str) -> DataFrame:
    """Per key, ``changes``: its changes that match a pattern of a subscriber, as the merge applies them."""
    fields = [*MERGE_ORDER, "cvss", "last_modified_date", *more]
    found = with_patterns(changes.select("cve_id", "description", *fields), live, links)
    return found.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(*fields, "patterns"))).alias("changes"))


def change_alerts(changes: DataFrame, live: DataFrame, links: DataFrame) -> DataFrame:
    """One alert per (email, cve_id, last_modified_date); of changes that share these, the first counts."""
    events = changes_in_order(changes, live, links, ["cve_id", "last_modified_date"])
    return match_users(events, live, links, lambda matching: F.slice(matching, 1, 1)).select(
        "email", "cve_id", "last_modified_date", "change.label.vendor", "change.label.product", "change.cvss")


def missed_changes(versions: DataFrame, first_fetch: DataFrame) -> DataFrame:
    """Inserts and updates that came too late to alert: fetched a day or more after their modification.

    ``first_fetch`` holds the date of the first fetch as ``_day``; that load is no change.
    """
    late = F.col("last_modified_date") <= F.col("fetched_at") - F.expr("INTERVAL 1 DAY")
    applied = versions.filter(F.col("action").isin("insert", "update") & late)
    return applied.join(F.broadcast(first_fetch), F.col("fetch_date") > F.col("_day")).drop("_day")


def missed_alerts(missed: DataFrame, alerting: DataFrame, live: DataFrame, links: DataFrame) -> DataFrame:
    """Per user and CVE, the last missed change that no alert for the same or a later modification made up for.

    ``alerting`` holds the changes that alert in time.
    """
    both = missed.withColumn("in_time", F.lit(False)).unionByName(alerting.withColumn("in_time", F.lit(True)))
    events = (changes_in_order(both, live, links, ["cve_id"], "in_time")
              .filter(F.exists("changes", lambda c: ~c["in_time"])))

    def last_open(matching: str) -> Column:
        told = F.array_max(F.transform(F.filter(matching, lambda c: c["in_time"]), lambda c: c["last_modified_date"]))
        unmet = F.filter(matching, lambda c: ~c["in_time"] & (told.isNull() | (told < c["last_modified_date"])))
        return F.slice(unmet, -1, 1)

    return match_users(events, live, links, last_open).select(
        "email", "cve_id", "change.label.vendor", "change.label.product", "change.cvss", "change.last_modified_date", "change.fetched_at")


def new_alerts(alerts: DataFrame, sent: DataFrame, changes: DataFrame) -> DataFrame:
    """Digests of the ``alerts`` for ``changes`` that the digests ``sent`` before do not hold with the same text and score.

    One row per user with a new alert: n_new, n_repeated and the new alerts as in :func:`user_digests`.
    Texts are compared by their SHA-256.
    """
    def content(description: str, cvss: str) -> Column:
        return F.struct(F.unhex(F.sha2(description, 256)).alias("text"), F.col(cvss).alias("cvss"))

    old = sent.select("email", F.explode("alerts").alias("_s")).select(
        "email", F.col("_s.cve_id").alias("cve_id"), content("_s.description", "_s.cvss").alias("_sent"))
    repeated = F.coalesce(F.col("_content").eqNullSafe(F.col("_sent")), F.lit(False))
    marked = (alerts.withColumn("_content", content("description", "cvss")).join(old, ["email", "cve_id"], "left")
              .withColumn("_new", ~repeated).drop("_content", "_sent"))
    return (with_texts(marked, changes).groupBy("email")
            .agg(F.count_if("_new").alias("n_new"), F.count_if(~F.col("_new")).alias("n_repeated"),
                 F.array_sort(F.collect_list(F.when(F.col("_new"), digest_item()))).alias("alerts"))
            .filter(F.col("n_new") > 0))
