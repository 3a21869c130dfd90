"""Physical plans: enrichment stays one JVM stage and scans read only what they need."""

import datetime as dt
from postlens.plans import posts


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_text(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_enrichment_has_no_shuffle_and_no_python(spark, sf001):
    from postlens.operators.enrich import enrich_posts

    messages = spark.read.parquet(f"{sf001}/topic_messages.parquet")
    plan = plan_text(enrich_posts(messages, posts.lexicon(spark, sf001)))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_sessions_scan_the_topic_once_and_top_tags_need_no_python(spark, sf001):
    assert plan_text(posts.user_sessions(spark, sf001)).count("FileScan") == 1
    assert "Python" not in plan_text(posts.approx_top_hashtags(spark, sf001))


def test_messages_are_parsed_once(spark, sf001):
    for job in (posts.enrich_posts, posts.storable_filter, posts.sentiment_trend,
                posts.keyword_search):
        assert optimized_text(job(spark, sf001)).count("from_json") == 1, job.__name__


def test_storable_filter_does_not_repeat_cleaning(spark, sf001):
    optimized = posts.trend_daily(spark, sf001)._jdf.queryExecution().optimizedPlan()
    filters = [line for line in optimized.toString().splitlines() if "Filter" in line]
    assert filters and not any("regexp_replace" in line for line in filters)


def test_scans_prune_columns(spark, sf001):
    plan = plan_text(posts.trend_daily(spark, sf001))
    assert "ReadSchema: struct<value:binary>" in plan or "struct<value:binary>" in plan
    plan = plan_text(posts.duplicate_post_report(spark, sf001))
    assert "struct<value:binary,timestamp:timestamp>" in plan


def test_aggregates_combine_before_the_shuffle(spark, sf001):
    for job in (posts.trend_hourly, posts.top_hashtags, posts.author_post_counts):
        plan = plan_text(job(spark, sf001))
        assert "partial_" in plan, job.__name__


def test_archive_lines_are_parsed_once(spark, sf001):
    from postlens.plans import archives

    for job in (archives.archive_rejects, archives.archive_scan, archives.message_encode,
                archives.archive_count):
        assert optimized_text(job(spark, sf001)).count("from_json") == 1, job.__name__


def test_searches_clean_each_text_and_parse_each_time_once(spark, sf001):
    for job in (posts.keyword_search, posts.map_points, posts.time_range, posts.keyword_trend_hourly,
                posts.keyword_sentiment_daily):
        plan = optimized_text(job(spark, sf001))
        assert plan.count("https?") <= 1 and plan.lower().count("rlike") <= 1, job.__name__


def test_filters_on_event_time_write_and_parse_no_dates(spark, sf001):
    # A filter computes every mention of a field anew.
    for job in (posts.trend_hourly, posts.hashtag_daily_counts):
        plan = optimized_text(job(spark, sf001)).lower()
        assert "gettimestamp" not in plan and "split(" not in plan, job.__name__


def test_a_fixed_clock_stamps_every_row(spark, sf0001):
    clock = dt.datetime(2026, 6, 1, 12, 0, 0, 250_000)
    processed = posts.stamp_processed_at(spark, sf0001, clock).select("processed_at").distinct()
    assert [r[0] for r in processed.collect()] == [clock]
    millis = str(int(clock.replace(tzinfo=dt.timezone.utc).timestamp() * 1000))
    for job in (posts.stamp_stored_at, posts.document_shape):
        assert [r[0] for r in job(spark, sf0001, clock).select("created_at").distinct().collect()] == [millis]
