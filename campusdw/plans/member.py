"""Member side: enrichment, wide profiles and registration reports.

The profile has one row per member, site and load day.  Each side is first
reduced to one row per key (latest registration, one advert, one website,
one payment summary), so duplicate log rows can never multiply a payment
total; the reduced sides are then left-joined to the day's members.
Payment totals and tiers cover every day of payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusdw.functions import rounded_share
from campusdw.operators.ranking import top_rows
from campusdw.operators.relational import count_by, pick_one, pick_smallest_row, text_order
from campusdw.plans.loads import cleaned
from campusdw.sources.sinks import overwrite_partitions, write_sorted
from campusdw.sources.tables import RawTables

PROFILE_COLUMNS = [
    "uid", "ad_id", "fullname", "iconurl", "lastlogin", "mailaddr", "memberlevel", "password", "paymoney",
    "phone", "qq", "register", "regupdatetime", "unitname", "userip", "zipcode", "appkey", "appregurl",
    "bdp_uuid", "reg_createtime", "domain", "isranreg", "regsource", "regsourcename", "adname", "siteid",
    "sitename", "siteurl", "site_delete", "site_createtime", "site_creator", "vip_id", "vip_level",
    "vip_start_time", "vip_end_time", "vip_last_modify_time", "vip_max_free", "vip_min_free",
    "vip_next_level", "vip_operator", "dt", "dn",
]

# Profile columns counted by the six registration reports.
REPORT_COLUMNS = ["appregurl", "sitename", "regsourcename", "adname", "memberlevel", "vip_level"]

TOP_PAYER_COLUMNS = ["uid", "memberlevel", "register", "appregurl", "regsourcename", "adname", "sitename",
                     "vip_level", "paymoney", "rownumber", "dt", "dn"]


class MemberInputs:
    """The six cleaned member-side inputs, from raw logs or from warehouse tables."""

    def __init__(self, members: DataFrame, registrations: DataFrame, ads: DataFrame, websites: DataFrame,
                 payments: DataFrame, tiers: DataFrame):
        self.members = members
        self.registrations = registrations
        self.ads = ads
        self.websites = websites
        self.payments = payments
        self.tiers = tiers

    @classmethod
    def from_raw(cls, spark: SparkSession, root: str) -> "MemberInputs":
        return cls(*(cleaned(spark, root, log) for log in
                     ("members", "registrations", "base_ads", "base_websites", "payments", "vip_levels")))


def latest_registrations(registrations: DataFrame) -> DataFrame:
    """One registration per (uid, dn): greatest dt, then the smallest row as text."""
    return pick_one(registrations, ["uid", "dn"], [F.col("dt").desc()] + text_order(registrations.columns))


def _tier_rows(tiers: DataFrame) -> DataFrame:
    """One tier row per (vip_id, dn), columns prefixed ``vip_``."""
    one = pick_smallest_row(tiers, ["vip_id", "dn"])
    return one.select(
        F.col("vip_id").alias("tier_id"), F.col("dn").alias("tier_dn"), "vip_level",
        F.col("start_time").alias("vip_start_time"), F.col("end_time").alias("vip_end_time"),
        F.col("last_modify_time").alias("vip_last_modify_time"), F.col("max_free").alias("vip_max_free"),
        F.col("min_free").alias("vip_min_free"), F.col("next_level").alias("vip_next_level"),
        F.col("operator").alias("vip_operator"),
    )


def payments_and_tiers(payments: DataFrame, tiers: DataFrame) -> DataFrame:
    """Each payment with the terms of its tier; an unknown tier leaves them, and ``vip_id``, NULL."""
    lookup = _tier_rows(tiers).drop("vip_max_free", "vip_min_free", "vip_operator")
    paid = payments.select("uid", "dn", F.col("paymoney").cast("decimal(20,4)").alias("paymoney"), "vip_id")
    return paid.join(lookup, (F.col("vip_id") == F.col("tier_id")) & (F.col("dn") == F.col("tier_dn")), "left").select(
        "uid", "dn", "paymoney", "vip_level", "vip_start_time", "vip_end_time", "vip_last_modify_time", "vip_next_level",
        F.col("tier_id").alias("vip_id"))


def summed_payments(rows: DataFrame) -> DataFrame:
    """One row per (uid, dn) from payments with tiers, or from such sums of several periods.

    Tier names and times are text maxima (start time the minimum); ``vip_id`` is the lowest.
    """
    return rows.groupBy("uid", "dn").agg(
        F.sum("paymoney").cast("decimal(20,4)").alias("paymoney"),
        F.max("vip_level").alias("vip_level"),
        F.min("vip_start_time").alias("vip_start_time"),
        F.max("vip_end_time").alias("vip_end_time"),
        F.max("vip_last_modify_time").alias("vip_last_modify_time"),
        F.max("vip_next_level").alias("vip_next_level"),
        F.min("vip_id").alias("vip_id"),
    )


def member_profiles(inputs: MemberInputs, day: str | None = None) -> DataFrame:
    """Wide profile rows: one per (uid, dn, dt) of the members, or of one day when ``day`` is given."""
    members = inputs.members if day is None else inputs.members.where(F.col("dt") == day)
    return profile_rows(members, latest_registrations(inputs.registrations), inputs.ads, inputs.websites,
                        summed_payments(payments_and_tiers(inputs.payments, inputs.tiers)), inputs.tiers)


def profile_rows(members: DataFrame, registrations: DataFrame, ads: DataFrame, websites: DataFrame,
                 paid: DataFrame, tiers: DataFrame) -> DataFrame:
    """Profiles of member rows; ``registrations`` and ``paid`` hold one row per (uid, dn).

    The remaining tier columns come from the lowest tier that a member paid for.
    """
    # One shuffle by (uid, dn) serves both the per-day dedup window and the joins on (uid, dn) below.
    members = members.repartition("uid", "dn")
    members = pick_one(members, ["uid", "dn", "dt"], text_order(members.columns)).drop("birthday", "email", "paymoney")
    reg = registrations.select(
        "uid", "dn", "appkey", "appregurl", "bdp_uuid", F.col("createtime").alias("reg_createtime"),
        "domain", "isranreg", "regsource", "regsourcename", "websiteid")
    ads = pick_smallest_row(ads, ["adid", "dn"]).select("adid", F.col("dn").alias("ad_dn"), "adname")
    sites = pick_smallest_row(websites, ["siteid", "dn"]).select(
        "siteid", F.col("dn").alias("site_dn"), "sitename", "siteurl", F.col("delete").alias("site_delete"),
        F.col("createtime").alias("site_createtime"), F.col("creator").alias("site_creator"))
    lowest = _tier_rows(tiers).select("tier_id", "tier_dn", "vip_max_free", "vip_min_free", "vip_operator")
    pay = paid.join(lowest, (F.col("vip_id") == F.col("tier_id")) & (F.col("dn") == F.col("tier_dn")), "left").drop(
        "tier_id", "tier_dn")
    profile = (
        members.join(reg, ["uid", "dn"], "left")
        .join(ads, (F.col("ad_id") == F.col("adid")) & (F.col("dn") == F.col("ad_dn")), "left")
        .join(sites, (F.col("websiteid") == F.col("siteid")) & (F.col("dn") == F.col("site_dn")), "left")
        .join(pay, ["uid", "dn"], "left")
    )
    return profile.select(*PROFILE_COLUMNS)


def enriched_members(inputs: MemberInputs, day: str) -> DataFrame:
    """Row-level left joins of a day's member rows, before any collapsing.

    Every member row (repeats kept) meets every registration, payment and
    lookup row of its key, so a member's row count is the product of its
    match counts.
    """
    members = inputs.members.where(F.col("dt") == day).select("uid", "ad_id", "dt", "dn")
    reg = inputs.registrations.select("uid", "dn", "appregurl", "regsourcename", "websiteid")
    ads = inputs.ads.select(F.col("adid"), F.col("dn").alias("ad_dn"), "adname")
    sites = inputs.websites.select(F.col("siteid"), F.col("dn").alias("site_dn"), "sitename")
    pay = inputs.payments.select("uid", "dn", "paymoney", "vip_id")
    tiers = inputs.tiers.select(F.col("vip_id").alias("tier_id"), F.col("dn").alias("tier_dn"), "vip_level")
    out = (
        members.join(reg, ["uid", "dn"], "left")
        .join(ads, (F.col("ad_id") == F.col("adid")) & (F.col("dn") == F.col("ad_dn")), "left")
        .join(sites, (F.col("websiteid") == F.col("siteid")) & (F.col("dn") == F.col("site_dn")), "left")
        .join(pay, ["uid", "dn"], "left")
        .join(tiers, (F.col("vip_id") == F.col("tier_id")) & (F.col("dn") == F.col("tier_dn")), "left")
    )
    return out.select("uid", "dt", "dn", "appregurl", "regsourcename", "websiteid", "adname", "sitename",
                      "paymoney", "vip_id", "vip_level")


def registration_count(profile: DataFrame, column: str) -> DataFrame:
    """Profile rows per (value, dt, dn); values compare as exact text and NULL is its own group."""
    return count_by(profile, [column, "dt", "dn"]).select(column, "num", "dt", "dn")


def top_payers(profile: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest paying profile rows per (dn, memberlevel) across all days.

    Ties go to the smaller uid, then the earlier day; NULL totals rank last.
    """
    order = [F.col("paymoney").desc_nulls_last(), F.col("uid").asc(), F.col("dt").asc()]
    return top_rows(profile, ["dn", "memberlevel"], order, k).select(*TOP_PAYER_COLUMNS)


def spend_by_channel(profile: DataFrame) -> DataFrame:
    """Per (regsourcename, dt, dn): profile rows, paying rows and their total."""
    return profile.groupBy("regsourcename", "dt", "dn").agg(
        F.count(F.lit(1)).alias("members"),
        F.count("paymoney").alias("payers"),
        F.sum("paymoney").cast("decimal(30,4)").alias("total"),
    )


def payer_conversion(registrations: DataFrame, payments: DataFrame) -> DataFrame:
    """Per channel and site: registered members, those who ever paid, and the paying share.

    A member's channel is that of its latest registration (ties: smallest channel name).
    """
    channel = pick_one(registrations.select("uid", "dn", "dt", "regsourcename"), ["uid", "dn"],
                       [F.col("dt").desc(), F.col("regsourcename").asc_nulls_first()])
    payers = payments.select("uid", "dn").distinct().withColumn("_paid", F.lit(1))
    joined = channel.join(payers, ["uid", "dn"], "left")
    counts = joined.groupBy("regsourcename", "dn").agg(
        F.count(F.lit(1)).alias("members"), F.count("_paid").alias("payers"))
    return counts.withColumn("share", rounded_share(F.col("payers"), F.col("members")))


def member_funnel(members: DataFrame, registrations: DataFrame, payments: DataFrame) -> DataFrame:
    """Per (dt, dn) of members: distinct members, those registered and those who ever paid."""
    logged = members.select("dt", "dn", "uid").distinct()
    registered = registrations.select("uid", "dn").distinct().withColumn("_reg", F.lit(1))
    paying = payments.select("uid", "dn").distinct().withColumn("_pay", F.lit(1))
    joined = logged.join(registered, ["uid", "dn"], "left").join(paying, ["uid", "dn"], "left")
    return joined.groupBy("dt", "dn").agg(
        F.count(F.lit(1)).alias("members"), F.count("_reg").alias("registered"), F.count("_pay").alias("paying"))


def current_members(member_rows: DataFrame) -> DataFrame:
    """Latest row per (uid, dn): greatest dt, then regupdatetime, then lastlogin, then smallest text row.

    Applying it to the union of a current table and new rows is an upsert
    that ignores merge order and replays.
    """
    order = [F.col("dt").desc_nulls_last(), F.col("regupdatetime").desc_nulls_last(),
             F.col("lastlogin").desc_nulls_last()] + text_order(member_rows.columns)
    return pick_one(member_rows, ["uid", "dn"], order)


# ---------------------------------------------------------------- jobs over raw tables

def _day(spark: SparkSession, root: str, day: str | None, log: str = "members") -> str:
    return day or RawTables(spark, root).latest_day(log)


def enrich_members_job(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Row-level member enrichment of one load day (default: the latest)."""
    return enriched_members(MemberInputs.from_raw(spark, root), _day(spark, root, day))


def member_profile_daily(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """The member profile of one load day (default: the latest)."""
    return member_profiles(MemberInputs.from_raw(spark, root), _day(spark, root, day))


BACKFILL_COLUMNS = ["uid", "dn", "dt", "regsourcename", "appregurl", "sitename", "adname", "memberlevel",
                    "paymoney", "vip_level"]


def _all_profiles(spark: SparkSession, root: str) -> DataFrame:
    return member_profiles(MemberInputs.from_raw(spark, root))


def registrations_by_url(spark: SparkSession, root: str) -> DataFrame:
    """Profile rows per registration URL, load day and site."""
    return registration_count(_all_profiles(spark, root), "appregurl")


def registrations_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Profile rows per registration website name, load day and site."""
    return registration_count(_all_profiles(spark, root), "sitename")


def registrations_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Profile rows per registration channel, load day and site."""
    return registration_count(_all_profiles(spark, root), "regsourcename")


def registrations_by_ad(spark: SparkSession, root: str) -> DataFrame:
    """Profile rows per advert name, load day and site."""
    return registration_count(_all_profiles(spark, root), "adname")


def registrations_by_member_level(spark: SparkSession, root: str) -> DataFrame:
    """Profile rows per member level, load day and site."""
    return registration_count(_all_profiles(spark, root), "memberlevel")


def registrations_by_vip_level(spark: SparkSession, root: str) -> DataFrame:
    """Profile rows per VIP tier, load day and site."""
    return registration_count(_all_profiles(spark, root), "vip_level")


def top_payers_job(spark: SparkSession, root: str) -> DataFrame:
    """Three highest-paying profile rows per site and member level."""
    return top_payers(_all_profiles(spark, root))


def member_spend_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Members, payers and total paid per channel, load day and site."""
    return spend_by_channel(_all_profiles(spark, root))


def payer_conversion_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Share of registered members per channel and site that ever paid."""
    raw = MemberInputs.from_raw(spark, root)
    return payer_conversion(raw.registrations, raw.payments).select(
        "regsourcename", "dn", "members", "payers", "share")


def daily_member_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Members, registered members and paying members per load day and site."""
    raw = MemberInputs.from_raw(spark, root)
    return member_funnel(raw.members, raw.registrations, raw.payments)


# ---------------------------------------------------------------- writers

def write_registration_reports(spark: SparkSession, profile: DataFrame, out: str) -> None:
    """Write the six count tables and the top-payer table from one cached read of the profile."""
    needed = profile.select(*sorted(set(REPORT_COLUMNS) | set(TOP_PAYER_COLUMNS) - {"rownumber"})).persist()
    try:
        for column in REPORT_COLUMNS:
            overwrite_partitions(registration_count(needed, column), f"{out}/register_{column}_num", ["dt", "dn"])
        write_sorted(top_payers(needed), f"{out}/register_top3_member_pay", ["memberlevel", "rownumber"])
    finally:
        needed.unpersist()
