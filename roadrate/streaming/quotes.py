"""Streaming jobs that generate quotes on request and whenever a driver's score changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from roadrate.functions.periods import HOUR, period_number
from roadrate.functions.policy_rates import DEFAULT_FACTS, PolicyRates
from roadrate.operators.policies import (
    PRICE_COLUMNS,
    answer_requests,
    price_policies,
    with_rating_facts,
)
from roadrate.operators.scores import (
    SCORE_VERSION,
    fill_missing_scores,
    get_latest_scores,
)
from roadrate.operators.skew import semi_join
from roadrate.session import materialize
from roadrate.sources.incremental import (
    append,
    read_appended,
    read_upserted,
    upsert,
    read_upserted_snapshot,
)
from roadrate.sources.runs import Run
from roadrate.streaming.runtime import (
    build_exactly_once_writer,
    first_arrivals,
    driver_bucket_filter,
    staged,
    with_bucket,
)

QUOTE_HISTORY_SCHEMA = """
    request_id bigint, score_id bigint, risk_score double, annual_premium double, monthly_premium double,
    pricing_tier string"""


def quote_on_request(
    requests: DataFrame,
    output: str,
    scores: DataFrame,
    rates: PolicyRates = PolicyRates(),
) -> DataStreamWriter:
    """Append exactly one quote per request to the quote history, even for late or duplicate requests."""
    score_history_df = _materialize_by_driver_bucket(fill_missing_scores(scores))

    def write_batch(run: Run, batch_df: DataFrame) -> None:
        with first_arrivals(
            run, batch_df, ["request_id"], period_number("requested_at", HOUR)
        ) as new_df:
            append(
                run,
                "quotes",
                answer_requests(
                    new_df,
                    score_history_df.filter(driver_bucket_filter(new_df, "user_id")),
                    rates,
                ),
            )

    return build_exactly_once_writer(requests, output, write_batch)


def read_quote_history(spark: SparkSession, output: str) -> DataFrame:
    return read_appended(spark, output, "quotes", QUOTE_HISTORY_SCHEMA)


def reprice_on_scores(
    scores: DataFrame,
    output: str,
    profiles: DataFrame,
    assignments: DataFrame,
    vehicles: DataFrame,
    rates: PolicyRates = PolicyRates(),
) -> DataStreamWriter:
    """Upsert each driver's quote based on their latest score. Stale and duplicate scores are ignored."""
    drivers_df = (
        profiles.select("user_id")
        .union(assignments.select("user_id"))
        .distinct()
        .toDF("driver_id")
    )
    facts_df = _materialize_by_driver_bucket(
        with_rating_facts(drivers_df, profiles, assignments, vehicles)
    )
    version = F.struct(*SCORE_VERSION)

    def write_batch(run: Run, batch_df: DataFrame) -> None:
        with staged(
            run.spark,
            get_latest_scores(batch_df).select(
                "driver_id", *reversed(SCORE_VERSION), "risk_score"
            ),
        ) as incoming_df:
            updates_df, bucket_filter = incoming_df, driver_bucket_filter(
                incoming_df, "driver_id"
            )
            if run.previous:
                existing_df = semi_join(
                    read_upserted_snapshot(run.previous).filter(bucket_filter),
                    incoming_df,
                    "driver_id",
                )
                joined_df = incoming_df.join(
                    existing_df.select("driver_id", version.alias("stored")),
                    "driver_id",
                    "left",
                )
                updates_df = joined_df.filter(
                    F.isnull("stored") | (version > F.col("stored"))
                )
            batch_facts_df = semi_join(
                facts_df.filter(bucket_filter), incoming_df, "driver_id"
            )
            quotes_df = price_policies(
                updates_df.join(batch_facts_df, "driver_id", "left").fillna(
                    DEFAULT_FACTS
                ),
                rates,
            )
            upsert(
                run,
                with_bucket(
                    quotes_df.select(*incoming_df.columns, *PRICE_COLUMNS), "driver_id"
                ),
                ["bucket", "driver_id"],
            )

    return build_exactly_once_writer(scores, output, write_batch)


def read_current_quotes(spark: SparkSession, output: str) -> DataFrame:
    return read_upserted(spark, output).drop("bucket")


def _materialize_by_driver_bucket(df: DataFrame) -> DataFrame:
    """Materialize `df` sorted by driver bucket. The row hash salts the sort, spreading a fleet's rows across tasks."""
    return materialize(
        with_bucket(df, "driver_id").orderBy("bucket", F.xxhash64(*df.columns))
    )
