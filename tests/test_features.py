"""Known answers for the feature operators, including each easy-to-get-wrong rule."""

from __future__ import annotations

import decimal

from pyspark.sql import functions as F

from readerscope.functions import pct_of, ratio_rounded
from readerscope.operators import features as fe
from tests.conftest import d, table, ts

D = decimal.Decimal


def _event(i, user, session, **kw):
    # Made-up web events for the test.
    row = {"event_id": f"e{i}", "user_id": user, "user_pseudo_id": f"p{user}", "event_name": "page_view",
           "event_date": d("2026-05-01"), "event_timestamp": ts("2026-05-01 10:00:00"), "session_id": session,
           "device_category": "mobile", "page_category": "sports", "engagement_time_msec": 1000,
           "is_bounce": False, "created_at": ts("2026-05-02 00:00:00")}
    row.update(kw)
    return row


def _empty(spark, name):
    return table(spark, name, [])


def test_web_activity_worked_example(spark):
    # Session a: one bounced mobile sports event of 2,000 ms; session b: three desktop events.
    rows = [
        _event(1, 1, "a", engagement_time_msec=2000, is_bounce=True),
        _event(2, 1, "b", device_category="desktop", engagement_time_msec=10000),
        _event(3, 1, "b", device_category="desktop", page_category="us_news", engagement_time_msec=10000),
        _event(4, 1, "b", device_category="desktop", page_category=None, engagement_time_msec=10000),
        _event(4, 1, "b", device_category="desktop", page_category=None, engagement_time_msec=10000),
    ]
    out = fe.web_activity_features(table(spark, "web_events", rows)).collect()[0]
    assert out.total_sessions == 2 and out.total_pageviews == 4
    assert out.avg_session_duration == 8.0
    assert out.pageviews_per_session == 2.0 and out.bounce_rate == 0.5
    assert out.mobile_ratio == 0.25 and out.desktop_ratio == 0.75 and out.ratio_sports == 0.5


def test_null_sessions_make_a_new_user(spark):
    # Made-up user and events for the test.
    rows = [_event(1, 7, None), _event(2, 7, None)]
    users = table(spark, "users", [{"user_id": 7, "email": "x@example.com", "created_at": ts("2026-01-01 00:00:00")}])
    out = fe.build_feature_store(users, table(spark, "web_events", rows), _empty(spark, "subscriptions"),
                                 _empty(spark, "newsletter"), _empty(spark, "social_events"),
                                 _empty(spark, "affiliate_clicks"), _empty(spark, "demographics")).collect()[0]
    assert out.total_sessions == 0 and out.total_pageviews == 2
    assert out.pageviews_per_session == D("0.0000") and out.is_new_user


def test_user_without_sources(spark):
    users = table(spark, "users", [{"user_id": 3, "email": "y@example.com", "created_at": ts("2025-06-01 08:00:00")}])
    out = fe.build_feature_store(users, _empty(spark, "web_events"), _empty(spark, "subscriptions"),
                                 _empty(spark, "newsletter"), _empty(spark, "social_events"),
                                 _empty(spark, "affiliate_clicks"), _empty(spark, "demographics")).collect()[0]
    assert out.days_since_last_visit == 365 and out.is_new_user and out.account_age_days == 365
    assert out.social_engagement_score == 0 and out.conversion_rate == D("0") and not out.has_children
    assert out.persona_label is None and out.cluster_id is None
    assert out.created_at == ts("2026-06-01 00:00:00")


def _sub(i, status, amount, cycles, next_date=None):
    return {"subscription_id": i, "user_id": 1, "billing_customer_id": f"c{i}", "plan_id": "sports_plus",
            "status": status, "amount": D(amount), "currency": "USD", "billing_cycle_count": cycles,
            "next_billing_date": next_date, "started_at": ts("2025-01-01 00:00:00"),
            "created_at": ts("2025-01-01 00:00:00"), "updated_at": ts("2025-01-01 00:00:00")}


def test_subscription_maxima_are_independent(spark):
    lone = fe.subscription_features(table(spark, "subscriptions", [_sub(1, "past_due", "14.99", 3,
                                                                         d("2026-05-27"))])).collect()[0]
    assert not lone.has_subscription and lone.subscription_amount == D("0.00") and lone.days_until_renewal == -5
    both = fe.subscription_features(table(spark, "subscriptions", [
        _sub(1, "past_due", "14.99", 3, d("2026-05-27")), _sub(2, "canceled", "29.99", 9)])).collect()[0]
    assert both.days_until_renewal == 0
    mix = fe.subscription_features(table(spark, "subscriptions", [
        _sub(1, "active", "14.99", 2, d("2026-06-11")), _sub(2, "canceled", "29.99", 9)])).collect()[0]
    assert mix.subscription_amount == D("14.99") and mix.total_billing_cycles == 9 and mix.days_until_renewal == 10


def test_commerce_counts_unconverted_revenue(spark):
    clicks = table(spark, "affiliate_clicks", [
        {"click_id": 1, "user_id": 1, "advertiser_id": "a", "click_timestamp": ts("2026-05-01 00:00:00"),
         "converted": False, "transaction_amount": D("10.00"), "created_at": ts("2026-05-01 00:00:00")},
        {"click_id": 1, "user_id": 1, "advertiser_id": "a", "click_timestamp": ts("2026-05-01 00:00:00"),
         "converted": False, "transaction_amount": D("10.00"), "created_at": ts("2026-05-01 00:00:00")}])
    out = fe.commerce_features(clicks).collect()[0]
    assert out.total_affiliate_clicks == 1 and out.total_transactions == 0
    assert out.total_revenue_generated == D("10.00")


def test_excluded_demographics_score_zero(spark):
    users = table(spark, "users", [{"user_id": 1, "email": "z@example.com", "created_at": ts("2026-01-01 00:00:00")}])
    demo = table(spark, "demographics", [{"demo_id": 5, "user_id": 1, "hashed_email": "h",
                                          "match_confidence": D("0.500"), "excluded": True,
                                          "age_range": "age_65_plus", "match_date": d("2026-05-01")}])
    out = fe.build_feature_store(users, _empty(spark, "web_events"), _empty(spark, "subscriptions"),
                                 _empty(spark, "newsletter"), _empty(spark, "social_events"),
                                 _empty(spark, "affiliate_clicks"), demo).collect()[0]
    assert out.age_score == 0


def test_latest_profile_wins(spark):
    rows = [{"record_id": 1, "user_id": 9, "email": "a", "newsletter_count": 1, "open_rate": D("0.1000"),
             "click_through_rate": D("0.0100"), "email_engagement_score": 0, "updated_at": ts("2026-01-01 00:00:00")},
            {"record_id": 2, "user_id": 9, "email": "a", "newsletter_count": 3, "open_rate": D("0.4000"),
             "click_through_rate": D("0.0200"), "email_engagement_score": 2, "updated_at": ts("2026-02-01 00:00:00")},
            {"record_id": 3, "user_id": None, "email": "b", "newsletter_count": 5, "open_rate": D("0.9000"),
             "click_through_rate": D("0.0300"), "email_engagement_score": 2, "updated_at": ts("2026-03-01 00:00:00")}]
    out = fe.newsletter_features(table(spark, "newsletter", rows)).collect()
    assert len(out) == 1 and out[0].newsletter_count == 3


def test_rederived_newsletter_fields(spark):
    flags = {f: False for f in ("nl_sports_alerts", "nl_morning_report", "nl_page_six_daily", "nl_celebrity_news",
                                "nl_evening_update", "nl_post_opinion", "nl_breaking_news", "nl_real_estate",
                                "nl_lifestyle_weekly")}
    rows = [dict(record_id=1, open_rate=D("0.1500"), nl_tech_news=True, newsletter_count=0,
                 email_engagement_score=1, engagement_tier="medium", subscribed_newsletters="nl_tech_news", **flags),
            dict(record_id=2, open_rate=D("0.3500"), nl_tech_news=False, newsletter_count=1,
                 email_engagement_score=2, engagement_tier="high", subscribed_newsletters=None, **flags)]
    out = {r.record_id: r for r in fe.rederive_newsletter_fields(table(spark, "newsletter", rows)).collect()}
    assert out[1].engagement_tier == "medium" and out[1].newsletter_count == 0
    assert out[1].subscribed_newsletters == "nl_tech_news" and out[1].matches_stored
    assert out[2].email_engagement_score == 2 and out[2].subscribed_newsletters is None
    assert not out[2].matches_stored


def test_exact_rounding_of_ties(spark):
    df = spark.createDataFrame([(1, 32), (1, 160), (3, 160), (57, 800), (-1, 8)], "n BIGINT, d BIGINT")
    got = [r[0] for r in df.select(ratio_rounded("n", "d", 4)).collect()]
    assert got == [D("0.0313"), D("0.0063"), D("0.0188"), D("0.0713"), D("-0.1250")]
    pct = df.select(pct_of(F.col("n"), F.col("d"))).collect()
    assert pct[0][0] == 3.1


def test_cold_start_rules_first_match(spark):
    df = spark.createDataFrame([(1, D("0.5000"), D("0.1"), D("0.1"), True, 0),
                                (2, D("0.5001"), D("0"), D("0"), True, 2),
                                (3, D("0.2"), D("0.3"), D("0.2001"), False, 1),
                                (4, D("0"), D("0"), D("0"), False, 0)],
                               "total_sessions INT, ratio_sports DECIMAL(5,4), ratio_celebrity DECIMAL(5,4), "
                               "ratio_entertainment DECIMAL(5,4), has_subscription BOOLEAN, newsletter_count SMALLINT")
    labels = [r[0] for r in df.orderBy("total_sessions").select(fe.cold_start_label()).collect()]
    assert labels == ["subscription_cold_start", "sports_cold_start", "celebrity_cold_start", "new_user"]
