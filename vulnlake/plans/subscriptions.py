"""Subscription jobs: intake of requests and clicks, matching and digests."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.operators import merge
from vulnlake.operators import subscriptions as subs
from vulnlake.operators import reach
from vulnlake.plans.browse import AS_OF
from vulnlake.plans.context import Catalog, browsing_catalog
from vulnlake.session import fresh_dir, materialize
from vulnlake.sources.store import warehouse_for


class Intake:
    """The subscription pipeline of one input folder, built lazily.

    Requests are expanded with the vendors, products and tags of ``cat``, which is the
    published snapshot when there is one.
    """

    def __init__(self, cat: Catalog):
        self.cat = cat

    def checked(self) -> DataFrame:
        return subs.validate_requests(self.cat.requests)

    def valid(self) -> DataFrame:
        return subs.valid_requests(self.checked())

    def users(self) -> DataFrame:
        return subs.register_users(self.valid())

    def expanded(self) -> DataFrame:
        cat = self.cat
        return subs.expand_requests(self.valid(), cat.tags, cat.vendors, cat.products, cat.rules_small)

    def confirmed(self) -> DataFrame:
        return subs.confirm_subscriptions(self.expanded(), self.cat.events)

    def after_unsubscribe(self) -> tuple[DataFrame, DataFrame]:
        return subs.unsubscribe(self.confirmed(), self.cat.events)

    def subscriptions(self) -> DataFrame:
        return self.after_unsubscribe()[0].select(*subs.SUBSCRIPTION_COLUMNS)

    def live(self) -> DataFrame:
        return self.subscriptions().filter("confirmed")


def validate_subscription_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request with its first failing form rule (null when valid)."""
    checked = Intake(browsing_catalog(spark, data_dir)).checked()
    return checked.select("request_id", "valid", "reason")


def register_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """One user per exact trimmed address of valid requests, created at its first request."""
    return Intake(browsing_catalog(spark, data_dir)).users()


def expand_subscription_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests expanded into unconfirmed subscriptions."""
    return Intake(browsing_catalog(spark, data_dir)).expanded()


def confirm_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanded subscriptions with confirmation clicks applied."""
    rows = Intake(browsing_catalog(spark, data_dir)).confirmed()
    return rows.select("email", "vendor", "product", "request_id", "target_pos", "confirmed")


def unsubscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriptions removed by their owners' unsubscribe clicks, flagging users left with none."""
    removed = Intake(browsing_catalog(spark, data_dir)).after_unsubscribe()[1]
    return removed.select("email", "vendor", "product", "request_id", "target_pos", "user_deleted")


def subscription_intake(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The subscription table after validation, expansion, confirmation and unsubscription.

    With a warehouse the rejected requests, the users (minus those removed by
    their own unsubscribe) and the subscriptions are published together.
    """
    intake = Intake(browsing_catalog(spark, data_dir, warehouse=warehouse))
    result = intake.subscriptions()
    wh = warehouse_for(spark, warehouse)
    if wh is None:
        return result
    remaining, removed = intake.after_unsubscribe()
    tables = {
        "rejected_requests": intake.checked().filter(~F.col("valid")).select("request_id", "reason"),
        "users": subs.remaining_users(intake.users(), removed),
        "subscription": remaining.select(*subs.SUBSCRIPTION_COLUMNS),
    }
    version = wh.publish(tables, based_on=wh.current())
    return wh.read("subscription", version)


def list_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live subscriptions with vendor and product names and display labels."""
    return subs.list_subscriptions(Intake(browsing_catalog(spark, data_dir)).subscriptions())


def matches(cat: Catalog, as_of: dt.datetime, **options) -> DataFrame:
    return subs.match_subscriptions(Intake(cat).live(), cat.state, cat.links, as_of, **options)


def match_subscriptions(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """(subscription, CVE) pairs for CVEs changed in the day before as_of."""
    m = matches(browsing_catalog(spark, data_dir), as_of)
    return m.select("email", "request_id", "target_pos", "vendor", "product", "cve_id")


def alerts_at(cat: Catalog, as_of: dt.datetime) -> DataFrame:
    """One alert per user and CVE changed in the day before as_of."""
    links, live = cat.links, materialize(Intake(cat).live(), "live-subscriptions")
    return subs.dedupe_alerts(subs.changed_within_day(cat.state, as_of), live, links)


def digests_at(cat: Catalog, as_of: dt.datetime) -> DataFrame:
    """One digest per user with an alert at as_of."""
    return subs.user_digests(alerts_at(cat, as_of), subs.changed_within_day(cat.state, as_of))


def dedupe_user_alerts(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """One alert per user and CVE, labelled by the newest matching subscription."""
    return alerts_at(browsing_catalog(spark, data_dir), as_of)


def user_digests(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                 warehouse: str | None = None) -> DataFrame:
    """One digest per user with alerts; with a warehouse, written to the outbox for as_of."""
    digests = digests_at(browsing_catalog(spark, data_dir, warehouse=warehouse), as_of)
    wh = warehouse_for(spark, warehouse)
    if wh is None:
        return digests
    return write_outbox(spark, digests, f"{wh.root}/outbox", as_of)


def write_outbox(spark: SparkSession, digests: DataFrame, outbox: str, as_of: dt.datetime) -> DataFrame:
    """Write the digests of one as_of, replacing only an earlier outbox of the same as_of."""
    digests.write.mode("overwrite").parquet(outbox_path(outbox, as_of))
    return read_outbox(spark, outbox, as_of)


def outbox_path(outbox: str, as_of: dt.datetime) -> str:
    return f"{outbox}/as_of={as_of.strftime('%Y%m%dT%H%M%S')}"


def read_outbox(spark: SparkSession, outbox: str, as_of: dt.datetime) -> DataFrame:
    return spark.read.parquet(outbox_path(outbox, as_of))


class CatalogUntil(Catalog):
    """The tables as they stood at a moment: items fetched, requests sent and clicks made by then."""

    def __init__(self, spark: SparkSession, data_dir: str, moment: dt.datetime):
        super().__init__(spark, data_dir)
        self.moment = moment

    def table(self, name: str) -> DataFrame:
        clock = {"nvd_items": "fetched_at", "sub_requests": "submitted_at", "sub_events": "occurred_at"}.get(name)
        rows = super().table(name)
        return rows.filter(F.col(clock) <= F.lit(self.moment).cast("timestamp_ntz")) if clock else rows


def digest_outbox_diff(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, warehouse: str | None = None) -> DataFrame:
    """The alerts of as_of's digests that the previous day's outbox does not hold, per user.

    The previous day's outbox is read where it was written. If it is missing, it is made from what
    was known then. Full digests go to ``outbox``, the new alerts to ``new-alerts``; both replace
    an earlier run of the same as_of.
    """
    wh = warehouse_for(spark, warehouse)
    root, before = wh.root if wh else fresh_dir(spark, "digests"), as_of - dt.timedelta(days=1)
    try:
        sent = read_outbox(spark, f"{root}/outbox", before)
    except AnalysisException:
        sent = write_outbox(spark, digests_at(CatalogUntil(spark, data_dir, before), before), f"{root}/outbox", before)
    cat = browsing_catalog(spark, data_dir, warehouse=warehouse)
    alerts, changes = materialize(alerts_at(cat, as_of), "alerts"), subs.changed_within_day(cat.state, as_of)
    write_outbox(spark, subs.user_digests(alerts, changes), f"{root}/outbox", as_of)
    return write_outbox(spark, subs.new_alerts(alerts, sent, changes), f"{root}/new-alerts", as_of)


def missed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who were never told of a CVE change because it was fetched more than a day after it."""
    cat = Catalog(spark, data_dir)
    # The catalogue needs no more than the applied versions: they are merged once.
    cat.versions = versions = materialize(cat.versions.filter(F.col("action") != merge.UNCHANGED), "changes")
    links = cat.links
    live = materialize(Intake(cat).live(), "live-subscriptions")
    first_fetch = cat.items.agg(F.min(F.to_date("fetched_at")).alias("_day"))
    found = subs.missed_alerts(subs.missed_changes(versions, first_fetch), subs.alerting_changes(versions), live, links)
    return found.select("email", "cve_id", "vendor", "product", "cvss", "last_modified_date", "fetched_at")


def subscription_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each live subscription with how many known CVEs it matches, and the condition to blame if there are none."""
    cat = browsing_catalog(spark, data_dir)
    live = materialize(Intake(cat).live(), "live-subscriptions")
    return reach.subscription_reach(live, cat.state, cat.links)
