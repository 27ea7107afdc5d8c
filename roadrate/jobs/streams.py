"""Streaming job entry points. Each processes a feed and returns its current output table.

By default the feed replays historical data from the data directory; see `roadrate.streaming.feeds.Feed` for live
input. Rerunning a job with the same `output` resumes where it stopped.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roadrate.functions.policy_rates import PolicyRates
from roadrate.session import new_scratch_path
from roadrate.sources.runs import publish
from roadrate.sources.tables import read_optional, read_policy_tables, read_table
from roadrate.streaming import quotes, sessions, telemetry
from roadrate.streaming.feeds import Feed

log = logging.getLogger(__name__)


def stream_dedupe_enrich(
    spark: SparkSession, data_dir: str, output: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Append each on-time point exactly once, enriched with driver policy attributes, and quarantine the rest."""
    output = output or new_scratch_path(spark, "points")
    job = partial(
        telemetry.ingest_points,
        profiles=read_optional(spark, data_dir, "driver_profile"),
    )
    feed.run(spark, data_dir, "trips", job, output)
    return telemetry.read_ingested_points(spark, output)


def stream_driver_hourly(
    spark: SparkSession, data_dir: str, output: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Maintain speeding and hard-event counts per driver in hourly tumbling windows, excluding late data."""
    output = output or new_scratch_path(spark, "hours")
    feed.run(spark, data_dir, "trips", telemetry.hourly_events, output)
    return telemetry.read_hourly_events(spark, output)


def stream_driver_sliding(
    spark: SparkSession, data_dir: str, output: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Maintain each driver's event rates over a seven-day sliding window with a one-day slide."""
    output = output or new_scratch_path(spark, "weeks")
    feed.run(spark, data_dir, "trips", telemetry.weekly_event_rates, output)
    return telemetry.read_weekly_event_rates(spark, output)


def stream_trip_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Sessionize each driver's points by inactivity gap, without relying on device trip ids."""
    output = output or new_scratch_path(spark, "sessions")
    feed.run(spark, data_dir, "trips", sessions.driving_sessions, output)
    return sessions.read_sessions(spark, output)


def stream_online_features(
    spark: SparkSession, data_dir: str, output: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Maintain the online table of lifetime driver features, and check parity with batch features from `trips`.

    Drivers with mismatched features are published under `parity` in the output directory.
    """
    output = output or new_scratch_path(spark, "features")
    feed.run(spark, data_dir, "trips", telemetry.online_features, output)
    online_df = telemetry.read_online_features(spark, output)
    batch_df = telemetry.compute_batch_features(read_table(spark, data_dir, "trips"))
    with publish(spark, f"{output}/parity") as run:
        n_mismatches = run.write(
            "differences", telemetry.find_feature_mismatches(online_df, batch_df)
        ).count()
    level = logging.WARNING if n_mismatches else logging.INFO
    log.log(
        level,
        "%d drivers' online features differ from batch; see %s.",
        n_mismatches,
        run.path("differences"),
    )
    return online_df


def stream_quote_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: Feed = Feed(),
    rates: PolicyRates = PolicyRates(),
) -> DataFrame:
    """Quote each request once, using its declared attributes and the risk score as of the request time."""
    output = output or new_scratch_path(spark, "quotes")
    job = partial(
        quotes.quote_on_request,
        scores=read_optional(spark, data_dir, "score_feed"),
        rates=rates,
    )
    feed.run(spark, data_dir, "quote_requests", job, output)
    return quotes.read_quote_history(spark, output)


def stream_reprice_on_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: Feed = Feed(),
    rates: PolicyRates = PolicyRates(),
) -> DataFrame:
    """Keep the quotes table current by repricing a driver whenever a newer score arrives."""
    output = output or new_scratch_path(spark, "quotes")
    profiles, assignments, vehicles = read_policy_tables(spark, data_dir)
    job = partial(
        quotes.reprice_on_scores,
        profiles=profiles,
        assignments=assignments,
        vehicles=vehicles,
        rates=rates,
    )
    feed.run(spark, data_dir, "score_feed", job, output)
    return quotes.read_current_quotes(spark, output)
