"""Reports over email activity: engagement, links, bounces, sessions and timing.

Most reports count *events*: distinct activity payloads, so that re-synced and
re-delivered copies count once (see :mod:`inboxlake.operators.events`). Each
report is a function of DataFrames, plus a job ``name(spark, source_dir)`` that
reads the sync tables from a folder.

Skew: one campaign may hold a large share of all events. Every per-campaign
figure here is an aggregate with map-side partial aggregation; distinct counts
are planned by Spark as an aggregate on ``(campaign_id, email_id)`` first, so
no single task ever holds a hot campaign's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inboxlake.functions.time import epoch_seconds, millis_to_timestamp
from inboxlake.operators.events import activity_rows, canonical_address, events
from inboxlake.sources.sync import read_sync


def _is(action: str):
    return F.col("action") == F.lit(action)


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    return events(read_sync(spark, source_dir, "activity_sync"))


def _rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity_rows(read_sync(spark, source_dir, "activity_sync"))


# Distinct events ---------------------------------------------------------------------


def dedup_events(ev: DataFrame) -> DataFrame:
    return ev.select(
        "email_id", "campaign_id", "action", "event_time", "url", "ip", "copies",
        millis_to_timestamp("first_extracted_ms").alias("first_extracted_at"),
    )


def dedup_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct email events: re-synced and re-delivered records collapse to one row each."""
    return dedup_events(_events(spark, source_dir))


# Engagement --------------------------------------------------------------------------


def engagement_by_campaign(ev: DataFrame) -> DataFrame:
    return ev.groupBy("campaign_id").agg(
        _count_if(_is("open")).alias("opens"),
        _count_if(_is("click")).alias("clicks"),
        _count_if(_is("bounce")).alias("bounces"),
        F.count_distinct(F.when(_is("open"), F.col("email_id"))).alias("unique_openers"),
        F.count_distinct(F.when(_is("click"), F.col("email_id"))).alias("unique_clickers"),
    )


def campaign_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed opens, clicks, bounces and unique people per campaign."""
    return engagement_by_campaign(_events(spark, source_dir))


def activity_by_day(ev: DataFrame) -> DataFrame:
    timed = ev.where(F.col("event_time").isNotNull())
    return timed.groupBy(F.to_date("event_time").alias("event_date"), "action").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("email_id").alias("people"),
    )


def daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily counts of events and people by action."""
    return activity_by_day(_events(spark, source_dir))


def engagement_by_subscriber(ev: DataFrame) -> DataFrame:
    return ev.groupBy("email_id").agg(
        _count_if(_is("open")).alias("opens"),
        _count_if(_is("click")).alias("clicks"),
        _count_if(_is("bounce")).alias("bounces"),
        F.count_distinct(F.when(_is("open"), F.col("campaign_id"))).alias("campaigns_opened"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def subscriber_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Engagement profile of each subscriber across campaigns."""
    return engagement_by_subscriber(_events(spark, source_dir))


def most_clicked_links(ev: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` links per campaign by clicks, ties by url in binary order.

    The per-(campaign, url) counts are aggregated first; the rank filter is
    planned as a window group limit, which keeps only ``n`` rows per campaign
    on each map task before the rank's shuffle.
    """
    clicks = ev.where(_is("click") & F.col("url").isNotNull()) \
        .groupBy("campaign_id", "url").agg(F.count(F.lit(1)).alias("clicks"))
    w = Window.partitionBy("campaign_id").orderBy(F.col("clicks").desc(), F.col("url").asc())
    ranked = clicks.withColumn("link_rank", F.row_number().over(w))
    return ranked.where(F.col("link_rank") <= n).select(
        "campaign_id", F.col("link_rank").cast("int"), "url", "clicks")


def top_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten most clicked links of each campaign."""
    return most_clicked_links(_events(spark, source_dir), 10)


def suppression_list(ev: DataFrame, soft_campaigns: int = 3) -> DataFrame:
    """Addresses with any hard bounce, or soft bounces in ``soft_campaigns`` or more campaigns."""
    bounces = ev.where(_is("bounce"))
    per_address = bounces.groupBy("email_id").agg(
        F.first(canonical_address(), ignorenulls=True).alias("email"),
        _count_if(F.col("bounce_type") == F.lit("hard")).alias("hard_bounces"),
        F.count_distinct(F.when(F.col("bounce_type") == F.lit("soft"), F.col("campaign_id")))
        .alias("soft_bounce_campaigns"),
        F.max("event_time").alias("last_bounce"),
    )
    return per_address.where((F.col("hard_bounces") > 0)
                             | (F.col("soft_bounce_campaigns") >= soft_campaigns)) \
        .select("email_id", "email", "hard_bounces", "soft_bounce_campaigns", "last_bounce")


def bounce_suppression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Addresses to suppress: any hard bounce, or soft bounces in three or more campaigns."""
    return suppression_list(_events(spark, source_dir))


def engagement_by_domain(ev: DataFrame) -> DataFrame:
    domain = F.substring_index(canonical_address(), "@", -1)
    return ev.withColumn("domain", domain).groupBy("domain").agg(
        F.count_distinct("email_id").alias("people"),
        F.count_distinct(F.when(_is("open"), F.col("email_id"))).alias("openers"),
        F.count_distinct(F.when(_is("click"), F.col("email_id"))).alias("clickers"),
    ).withColumn(
        "click_to_open",
        F.when(F.col("openers") > 0, F.col("clickers") / F.col("openers")),
    )


def domain_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open and click rates by recipient email domain."""
    return engagement_by_domain(_events(spark, source_dir))


def open_hour_profile(ev: DataFrame) -> DataFrame:
    opens = ev.where(_is("open") & F.col("event_time").isNotNull())
    weekday = ((F.dayofweek("event_time") + 5) % 7 + 1).cast("int")
    counts = opens.groupBy(weekday.alias("weekday"), F.hour("event_time").cast("int").alias("hour")) \
        .agg(F.count(F.lit(1)).alias("opens"))
    # At most 7 x 24 rows reach this window, so one partition is enough.
    total = F.sum("opens").over(Window.partitionBy())
    return counts.withColumn("share", F.col("opens") / total)


def send_hour_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open events by weekday (1 = Monday) and hour of the event clock."""
    return open_hour_profile(_events(spark, source_dir))


# Sessions and rolling windows ---------------------------------------------------------


def sessionize(ev: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per subscriber: a gap over ``gap_minutes`` starts a new one.

    A subscriber may hold a large share of all events, so sessions are found in
    two levels. First within each (subscriber, clock hour), which spreads one
    subscriber's events over many tasks; then the per-hour session pieces, far
    fewer rows, are stitched per subscriber with the same gap rule. Pieces are
    reduced per campaign before they meet the stitched sessions, which keeps
    distinct campaign counts exact without joining events back.
    """
    gap = gap_minutes * 60
    timed = ev.where(F.col("event_time").isNotNull()) \
        .withColumn("_t", epoch_seconds("event_time")) \
        .withColumn("_hour", F.floor(F.col("_t") / 3600))
    running = Window.unboundedPreceding, Window.currentRow
    w1 = Window.partitionBy("email_id", "_hour").orderBy("_t")
    prev = F.lag("_t").over(w1)
    local = timed.withColumn("_starts", F.when(prev.isNull() | (F.col("_t") - prev > gap), 1)
                             .otherwise(0)) \
        .withColumn("_local", F.sum("_starts").over(w1.rowsBetween(*running)))
    piece_campaigns = local.groupBy("email_id", "_hour", "_local", "campaign_id").agg(
        F.min("event_time").alias("_first"), F.max("event_time").alias("_last"),
        F.min("_t").alias("_start"), F.max("_t").alias("_end"), F.count(F.lit(1)).alias("_events"))
    pieces = piece_campaigns.groupBy("email_id", "_hour", "_local").agg(
        F.min("_start").alias("_start"), F.max("_end").alias("_end"))
    w2 = Window.partitionBy("email_id").orderBy("_start", "_hour", "_local")
    prev_end = F.lag("_end").over(w2)
    stitched = pieces.withColumn(
        "_starts", F.when(prev_end.isNull() | (F.col("_start") - prev_end > gap), 1).otherwise(0)) \
        .withColumn("_session", F.sum("_starts").over(w2.rowsBetween(*running))) \
        .select("email_id", "_hour", "_local", "_session")
    # Events without an email id form sessions of their own, so a null id must match itself.
    stitched = stitched.select(F.col("email_id").alias("_email"), F.col("_hour").alias("_h"),
                               F.col("_local").alias("_l"), "_session")
    assigned = piece_campaigns.join(stitched, F.col("email_id").eqNullSafe(F.col("_email"))
                                    & (F.col("_hour") == F.col("_h")) & (F.col("_local") == F.col("_l")))
    return assigned.groupBy("email_id", "_session").agg(
        F.min("_first").alias("session_start"),
        F.max("_last").alias("session_end"),
        F.sum("_events").alias("events"),
        F.count_distinct("campaign_id").alias("campaigns"),
    ).drop("_session")


def activity_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions of each subscriber's events with a 30-minute inactivity gap."""
    return sessionize(_events(spark, source_dir), 30)


def rolling_openers(ev: DataFrame, days: int = 7) -> DataFrame:
    """Distinct openers per list over the ``days`` days ending on each day with an open.

    Every distinct (list, person, open day) is spread to the ``days`` days whose
    window contains it, then counted per (list, day): one aggregate, no
    self-join and no window over a hot list.
    """
    opened = ev.where(_is("open") & F.col("event_time").isNotNull()) \
        .select("list_id", "email_id", F.to_date("event_time").alias("open_day")).distinct()
    spread = opened.select(
        "list_id", "email_id",
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_offset"), "open_day",
    ).withColumn("day", F.date_add("open_day", F.col("_offset")))
    return spread.groupBy("list_id", "day").agg(
        F.count_distinct("email_id").alias("openers_7d"),
        F.min("_offset").alias("_nearest"),
    ).where(F.col("_nearest") == 0).drop("_nearest")


def rolling_7day_openers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct openers per list over a sliding seven-day window."""
    return rolling_openers(_events(spark, source_dir), 7)


# Raw-row reports ----------------------------------------------------------------------


def lag_by_extract_day(rows: DataFrame, late_hours: float = 48.0) -> DataFrame:
    timed = rows.where(F.col("event_time").isNotNull())
    lag = (F.col("extracted_at_ms") / F.lit(1000.0) - epoch_seconds("event_time")) / F.lit(3600.0)
    return timed.withColumn("_lag", lag).groupBy(
        F.to_date(millis_to_timestamp("extracted_at_ms")).alias("extract_date")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("_lag") > late_hours).alias("late_rows"),
        F.max("_lag").alias("max_lag_hours"),
        _count_if(F.col("_lag") < 0).alias("negative_lag_rows"),
    )


def ingest_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late activity rows reach the stage, per UTC extraction day."""
    return lag_by_extract_day(_rows(spark, source_dir))


def approx_people_by_list_month(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    timed = rows.where(F.col("event_time").isNotNull())
    return timed.groupBy("list_id", F.trunc(F.to_date("event_time"), "MM").alias("month")).agg(
        F.approx_count_distinct("email_id", rsd).cast("double").alias("approx_people"))


def approx_people_per_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct people active per list and month (HyperLogLog++, 1% rsd)."""
    return approx_people_by_list_month(_rows(spark, source_dir))


def approx_openers_by_campaign(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    return rows.where(_is("open")).groupBy("campaign_id").agg(
        F.approx_count_distinct("email_id", rsd).cast("double").alias("approx_openers"))


def approx_unique_openers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct openers per campaign (HyperLogLog++, 1% rsd)."""
    return approx_openers_by_campaign(_rows(spark, source_dir))


def address_spellings(rows: DataFrame) -> DataFrame:
    per_id = rows.groupBy("email_id").agg(
        F.count_distinct("email_address").alias("spellings"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(canonical_address()).alias("_forms"),
        F.first(canonical_address(), ignorenulls=True).alias("_form"),
    ).where(F.col("spellings") > 1)
    canonical = F.when(F.col("_forms") == 1, F.col("_form"))
    return per_id.select(
        "email_id",
        canonical.alias("canonical_email"),
        "spellings", "rows",
        (F.md5(canonical) == F.col("email_id")).alias("id_matches"),
    )


def email_identity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Address spellings per email id that differ only in case or surrounding spaces."""
    return address_spellings(_rows(spark, source_dir))
