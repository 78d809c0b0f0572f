"""What readers are worth offering: content that leads to purchases, newsletters to suggest, segments to sell, subscriptions that last."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerscope import config, schemas
from readerscope.operators.features import as_of_timestamp
from readerscope.operators.identity import stitch_web_events
from readerscope.operators.timeline import Nearest, look_around


def page_views(web_events: DataFrame, bridge: DataFrame) -> DataFrame:
    """(event_id, user_id, event_timestamp, page_category) of page views, anonymous ones attributed through the bridge."""
    views = web_events.filter(F.col("event_name") == "page_view").select(
        "event_id", "user_id", "user_pseudo_id", "event_timestamp", "page_category")
    return (stitch_web_events(views, bridge).filter(F.col("user_id").isNotNull())
            .select("event_id", "user_id", "event_timestamp", "page_category"))


def commerce_attribution(clicks: DataFrame, views: DataFrame) -> DataFrame:
    """Affiliate clicks, conversions and revenue by the category of the reader's last page view before the click.

    ``views`` is what :func:`page_views` returns. A view at the time of the click counts; of several at one
    time, the one with the smallest event id. Clicks without a view stay, with ``viewed`` false.
    """
    # One view for each reader and moment; the struct tells a view without a category from no view.
    view = F.struct(F.min_by("page_category", "event_id").alias("page_category")).alias("view")
    none = F.lit(None)
    seen = views.groupBy("user_id", F.col("event_timestamp").alias("at")).agg(view).select(
        "user_id", "at", none.cast("bigint").alias("click_id"), none.cast("boolean").alias("converted"),
        none.cast("decimal(10,2)").alias("amount"), "view")
    clicked = clicks.select(
        "user_id", F.col("click_timestamp").alias("at"), "click_id", "converted", F.col("transaction_amount").alias("amount"),
        none.cast(seen.schema["view"].dataType).alias("view"), F.lit(True).alias("is_click"))
    rows = clicked.unionByName(seen.withColumn("is_click", F.lit(False)))
    # False sorts before true, so a view counts for the clicks of its own moment.
    credited = look_around(rows, "user_id", "at", ["is_click", "click_id"], last_view=Nearest("view")).filter("is_click")
    return credited.groupBy(F.col("last_view.page_category").alias("page_category"),
                            F.col("last_view").isNotNull().alias("viewed")).agg(
        F.count(F.lit(1)).alias("clicks"), F.count_if("converted").alias("conversions"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("revenue"))


def subscription_retention(subscriptions: DataFrame, as_of: _dt.date | str = config.AS_OF, days: int = 30) -> DataFrame:
    """Per plan and start month, the share of subscriptions still running after each further period of ``days``.

    A subscription is eligible for period k if k periods have passed since its start, and retained if it
    wasn't canceled by then. Subscriptions are first counted by how many periods they have seen and outlived, so only those
    counts are spread over the periods.
    """
    length = days * 86_400 * 1_000_000

    def micros(later, earlier):
        return F.timestamp_diff("MICROSECOND", earlier, later)

    last = F.call_function("div", micros(as_of_timestamp(as_of), F.col("started_at")), F.lit(length))
    lived = micros(F.col("canceled_at"), F.col("started_at"))
    outlived = F.when(lived.isNull(), last + 1).when(lived <= 0, 0).otherwise(
        F.least(F.call_function("div", lived + (length - 1), F.lit(length)), last + 1))
    grouped = (subscriptions.filter(F.col("started_at") <= as_of_timestamp(as_of))
               .select("plan_id", F.trunc("started_at", "month").alias("start_month"), last.alias("last"), outlived.alias("outlived"))
               .groupBy("plan_id", "start_month", "last", "outlived").agg(F.count(F.lit(1)).alias("n")))
    spread = grouped.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), "last")).alias("period"))
    return (spread.groupBy("plan_id", "start_month", F.col("period").cast("int").alias("period"))
            .agg(F.sum("n").alias("eligible"),
                 F.sum(F.when(F.col("period") < F.col("outlived"), F.col("n")).otherwise(0)).alias("retained"))
            .withColumn("retention", F.col("retained") / F.col("eligible")))


def newsletter_recommendations(profiles: DataFrame, features: DataFrame) -> DataFrame:
    """Newsletters that each reader doesn't take yet, ranked by their popularity within the reader's persona.

    ``profiles`` are email profiles resolved to users. A reader takes a newsletter if any of their profiles does. Each
    persona's newsletters are ranked once; a reader's list is that ranking without what they take.
    """
    flags = schemas.NEWSLETTER_FLAGS
    taken = (profiles.filter(F.col("user_id").isNotNull()).groupBy("user_id")
             .agg(*[F.coalesce(F.bool_or(f), F.lit(False)).alias(f) for f in flags]))
    readers = taken.join(features.filter(F.col("persona_label").isNotNull()).select("user_id", "persona_label"), "user_id")
    share = [F.struct((-F.count_if(f) / F.count(F.lit(1))).alias("share"), F.lit(i).alias("place"), F.lit(f).alias("newsletter"))
             for i, f in enumerate(flags)]
    popular = readers.groupBy("persona_label").agg(F.array_sort(F.array(*share)).alias("popular"))
    takes = F.array(*[F.col(f) for f in flags])
    offered = F.filter("popular", lambda n: ~F.get(takes, n["place"]))
    return (readers.join(popular, "persona_label").select("user_id", F.posexplode(offered).alias("place", "found"))
            .select("user_id", F.col("found.newsletter").alias("newsletter"), F.abs("found.share").alias("persona_share"),
                    (F.col("place") + 1).alias("rank")))


def audience_inventory(features: DataFrame, demographics: DataFrame, push: DataFrame, views: DataFrame,
                       as_of: _dt.date | str = config.AS_OF, days: int = 30) -> DataFrame:
    """Readers and their page views of the last ``days`` by persona, age band and push opt-in.

    ``demographics`` holds at most one row a user, ``views`` is what :func:`page_views` returns. Every reader with a persona is in exactly one row.
    """
    end = as_of_timestamp(as_of)
    recent = (views.filter((F.col("event_timestamp") < end) & (F.col("event_timestamp") >= F.timestamp_add("DAY", F.lit(-days), end)))
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("views")))
    opted = push.filter("push_opted_in and push_is_active").select("user_id").distinct().withColumn("opted", F.lit(True))
    readers = (features.filter(F.col("persona_label").isNotNull()).select("user_id", "persona_label")
               .join(demographics.filter(F.col("user_id").isNotNull()).select("user_id", "age_range"), "user_id", "left")
               .join(opted, "user_id", "left").join(recent, "user_id", "left"))
    return readers.groupBy("persona_label", "age_range", F.coalesce("opted", F.lit(False)).alias("push_opted_in")).agg(
        F.count(F.lit(1)).alias("readers"), F.count("views").alias("active_readers"),
        F.coalesce(F.sum("views"), F.lit(0)).alias("page_views"))
