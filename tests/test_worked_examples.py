"""Test reports on small synthetic datasets against hand-calculated expected values."""

from datetime import date
from math import log

import pytest

from roadrate.jobs import streams
from roadrate.operators.monitoring import compute_split_drift
from roadrate.plans import evaluation, monitoring, policies
from roadrate.session import create_local_df
from tests.support import NAN, at, approx_rows, point, rows, write_tables

MARCH = date(2025, 3, 1)
APRIL = date(2025, 4, 1)
JUNE = date(2025, 6, 1)
END_OF_MARCH = at(days=28, hours=12, microseconds=-1)
START_OF_APRIL = at(days=28, hours=12)

# PSI when ten equal-frequency bins collapse into one: one bin goes from 0.1 to 1, and nine drop to the 0.0001 floor.
SINGLE_BIN_PSI = 0.9 * log(10) + 9 * 0.0999 * log(1000)


def label(name: str, claim: int | None, **more) -> dict:
    return {"trip_id": name, "user_id": name, "claim": claim} | more


def score(driver: str, value: float, model: str = "north") -> dict:
    return {
        "score_id": 1,
        "driver_id": driver,
        "model_name": model,
        "scored_at": at(),
        "risk_score": value,
    }


@pytest.fixture(scope="module")
def judged(tmp_path_factory) -> str:
    """Write five valid cases as drivers and trips. By descending risk: claim, claim/no-claim tie, no claim, claim."""
    cases = {
        "a": (0.9, 1),
        "b": (0.5, 2),
        "c": (0.5, 0),
        "d": (0.3, None),
        "e": (0.1, 1),
        "invalid": (NAN, 1),
    }
    labels = [label(name, claim) for name, (_, claim) in cases.items()] + [
        label("a", 0)
    ]
    scores = [score(name, 100 * p) for name, (p, _) in cases.items()] + [
        score("new", 70),
        score("a", 40, "south"),
    ]
    trip_scores = [
        {
            "trip_id": name,
            "p_claim": p,
            "scored_at": START_OF_APRIL if name == "e" else END_OF_MARCH,
        }
        for name, (p, _) in (cases | {"unlabelled": (0.7, None)}).items()
    ]
    input_dir = tmp_path_factory.mktemp("judged")
    return write_tables(
        input_dir,
        trip_labels=labels,
        score_feed=scores,
        trip_score_feed=trip_scores * 2,
    )


def test_threshold_tuning_per_model_and_objective(spark, judged):
    assert rows(evaluation.threshold_tuning(spark, judged)) == approx_rows(
        ("north", "cost", 0.1, 2.0, 3, 2, 0, 0),
        ("north", "f1", 0.1, 0.75, 3, 2, 0, 0),
        ("north", "youden", 0.9, 1 / 3, 1, 0, 2, 2),
        *[
            ("south", objective, 0.5, None, 0, 0, 1, 0)
            for objective in ("cost", "f1", "youden")
        ],
    )


def test_threshold_ties_resolve_to_lowest_for_f1_and_highest_for_youden(
    spark, tmp_path
):
    scores = [
        score(name, value, "ends") for name, value in zip("acdb", (80, 60, 40, 20))
    ]
    scores += [
        score(name, value, "turns") for name, value in zip("acbd", (80, 60, 40, 20))
    ]
    input_dir = write_tables(
        tmp_path, score_feed=scores, trip_labels=map(label, "abcd", (1, 1, 0, 0))
    )
    result = rows(
        evaluation.threshold_tuning(spark, input_dir),
        "model_name",
        "objective",
        "threshold",
    )
    assert {("ends", "f1", 0.2), ("turns", "youden", 0.8)} <= set(result)


def test_lift_keeps_tied_trips_in_one_decile(spark, judged):
    assert rows(evaluation.lift_deciles(spark, judged)) == approx_rows(
        (1, 1, 1, 1.0, 5 / 3, 1 / 3),
        (3, 2, 1, 0.5, 5 / 6, 2 / 3),
        (7, 1, 0, 0.0, 0.0, 2 / 3),
        (9, 1, 1, 1.0, 5 / 3, 1.0),
    )


def test_monthly_backtest_auc_counts_ties_as_half(spark, judged):
    assert rows(evaluation.monthly_backtest(spark, judged)) == approx_rows(
        (MARCH, 4, 2, 0.55, 0.15, 0.875), (APRIL, 1, 1, 0.1, 0.81, None)
    )


def test_calibration_curve_assigns_boundary_values_to_upper_bin(spark, judged):
    assert rows(evaluation.calibration_curve(spark, judged)) == approx_rows(
        (1, 1, 0.1, 1.0, 0.81),
        (3, 1, 0.3, 0.0, 0.09),
        (5, 2, 0.5, 0.5, 0.25),
        (9, 1, 0.9, 1.0, 0.01),
    )


def test_feature_drift(spark):
    train = [(False, float(value), 5.0, float(value)) for value in range(10)]
    test = [(True, 99.0, 5.0, None), (True, 9.0, 4.0, None), (True, None, 5.0, None)]
    drivers = create_local_df(
        spark,
        train + test,
        "is_test boolean, shifted double, tied double, unseen double",
    )
    assert rows(compute_split_drift(drivers, drivers.columns[1:])) == approx_rows(
        ("shifted", 10, 2, SINGLE_BIN_PSI),
        ("tied", 10, 3, 0.0),
        ("unseen", 10, 0, None),
    )


def test_telemetry_drift_uses_first_month_of_each_metric_as_baseline(spark, tmp_path):
    march = [
        point(speed=float(speed), accel=NAN, received_at=END_OF_MARCH)
        for speed in range(10)
    ]
    april = [point(speed=-5.0, received_at=START_OF_APRIL)] * 2 + [
        point(speed=None, received_at=START_OF_APRIL)
    ]
    assert rows(
        monitoring.monthly_telemetry_drift(
            spark, write_tables(tmp_path, trips=march + april)
        )
    ) == approx_rows(
        ("accel", APRIL, 2, 0.0),
        ("speed", MARCH, 10, 0.0),
        ("speed", APRIL, 1, SINGLE_BIN_PSI),
    )


def test_program_kpis_compare_with_previous_calendar_month(spark, tmp_path):
    events = [
        ("ann", "a", 2.6, END_OF_MARCH),
        ("ann", "b", 2.5, at()),
        ("bo", "c", -3.0, at()),
        ("bo", "c", NAN, at()),
    ]
    events += [
        (" ann", "a", 0.0, START_OF_APRIL),
        ("bo", "d", 0.0, START_OF_APRIL),
        ("cy", "e", -4.0, START_OF_APRIL),
    ]
    events += [
        ("cy", "f", 0.0, at(days=100)),
        ("cy", "g", 0.0, None),
        (None, "h", 0.0, at()),
    ]
    points = [
        point(**dict(zip(("user_id", "trip_id", "accel", "event_time"), event)))
        for event in events
    ]
    assert rows(
        monitoring.monthly_program_kpis(
            spark, write_tables(tmp_path, trips=points + points[:1])
        )
    ) == approx_rows(
        (MARCH, 2, 3, 1.5, 0.25, 0, 0),
        (APRIL, 3, 3, 1.0, 1 / 3, 2, 1),
        (JUNE, 1, 1, 1.0, 0.0, 0, 0),
    )


def test_renewal_change_is_capped_at_35_percent_subject_to_premium_bounds(
    spark, tmp_path
):
    current_premiums = {
        "a": 800.0,
        "b": 1000.0,
        "c": 2000.0,
        "d": 100.0,
        "e": 9000.0,
        "f": 0.0,
        "g": NAN,
    }
    profiles = [
        {"user_id": name, "current_premium": premium}
        for name, premium in current_premiums.items()
    ]
    input_dir = write_tables(
        tmp_path,
        driver_profile=profiles,
        score_feed=[score(name, 50) for name in "abcdefgh"],
    )
    assert rows(policies.renewal_premium_cap(spark, input_dir)) == approx_rows(
        ("a", 1212.0, 800.0, 1080.0, "lowered"),
        ("b", 1212.0, 1000.0, 1212.0, "none"),
        ("c", 1212.0, 2000.0, 1300.0, "raised"),
        ("d", 1212.0, 100.0, 600.0, "lowered"),
        ("e", 1212.0, 9000.0, 3500.0, "raised"),
        *[(name, 1212.0, None, 1212.0, "none") for name in "fgh"],
    )


def test_fairness_flags_scores_at_or_above_50_and_groups_unknown_ages_separately(
    spark, tmp_path
):
    profiles = [
        {"user_id": "a", "gender": "f", "age": 20},
        {"user_id": "b", "gender": "f", "age": 21},
    ]
    scores = map(score, "abc", (50, 25, 75))
    labels = [label("a", 1), label("b", 0)]
    input_dir = write_tables(
        tmp_path, driver_profile=profiles, score_feed=scores, trip_labels=labels
    )
    unknown_group = ("unknown", 1, 75.0, 480 * 1.3 + 720 * 0.95, 1.0, 0.0, None, 1.0)
    assert rows(policies.fairness_by_group(spark, input_dir)) == approx_rows(
        (
            "age_category",
            "16-20",
            1,
            50.0,
            480 * 1.1 + 720 * 1.75 * 0.95,
            1.0,
            1.0,
            1.0,
            None,
        ),
        (
            "age_category",
            "21-25",
            1,
            25.0,
            480 * 0.9 + 720 * 1.35 * 0.95,
            0.0,
            0.0,
            None,
            0.0,
        ),
        ("age_category", *unknown_group),
        ("gender", "f", 2, 37.5, 1540.2, 0.5, 0.5, 1.0, 0.0),
        ("gender", *unknown_group),
    )


def test_weekly_sliding_window_is_start_inclusive_and_end_exclusive(spark, tmp_path):
    before = point(
        event_time=END_OF_MARCH,
        received_at=END_OF_MARCH,
        speed=43.76,
        hour_of_day=-1,
        rain=None,
    )
    after = point(
        event_time=START_OF_APRIL,
        received_at=START_OF_APRIL,
        speed=43.75,
        accel=-3.1,
        hour_of_day=5,
        rain=1,
    )
    weekly_df = streams.stream_driver_sliding(
        spark, write_tables(tmp_path, trips=[before, after, after])
    )
    assert rows(weekly_df.drop("user_id")) == [
        (at(days=21, hours=12), 1, 1, 0, 0, 0),
        *[(at(days=day, hours=12), 2, 0.5, 0.5, 0.5, 0.5) for day in range(22, 28)],
        (START_OF_APRIL, 1, 0, 1, 1, 1),
    ]


def test_capture_rate_counts_missing_samples_and_label_only_trips(spark, tmp_path):
    points = [point(ts=ts) for ts in (0, 0, 63, 64, 99)] + [
        point(trip_id="undated", ts=0),
        point(trip_id=None),
    ]
    input_dir = write_tables(
        tmp_path,
        trips=points,
        trip_labels=[label("ann_1741003200", 0), label("bo_1741003200", 1)],
    )
    assert rows(monitoring.trip_capture_rate(spark, input_dir)) == approx_rows(
        (MARCH, 2, 1, 0.5, 0.04, False), (None, 1, 1, 1.0, 1.0, True)
    )


def test_score_is_fresh_only_within_24_hours_after_last_point(spark, tmp_path):
    latency_hours = {"at once": 0, "just in time": 24, "late": 27, "stale": -1}
    trip_scores = [
        {"trip_id": trip, "scored_at": at(hours=hours)}
        for trip, hours in latency_hours.items()
    ]
    points = [
        point(trip_id=trip, received_at=at(hours=hours))
        for trip in [*latency_hours, "unscored"]
        for hours in (-2, 0)
    ]
    result = monitoring.score_freshness(
        spark, write_tables(tmp_path, trips=points, trip_score_feed=trip_scores * 2)
    )
    assert rows(result) == approx_rows((MARCH, 5, 2, 1, 1, 1, 0.4, 17.0))


def test_claim_evidence_reports_each_finding_type(spark, tmp_path):
    readings = {
        "calm": ("calm", -3.0),
        "crash": (" crash", -40.0),
        "deaf": ("deaf", NAN),
        "lent": ("bo", 9.0),
    }
    readings |= {"nameless": (None, 2.6), "unclaimed": ("unclaimed", 9.0)}
    points = [
        point(trip_id=trip, user_id=driver, accel=accel)
        for trip, (driver, accel) in readings.items()
    ]
    labels = [
        label(trip, int(trip != "unclaimed"), severity=100.0)
        for trip in [*readings, "silent"]
    ] * 2
    result = monitoring.claim_evidence(
        spark, write_tables(tmp_path, trips=points, trip_labels=labels)
    )
    assert rows(result, "trip_id", "claim_loss", "lowest_accel", "finding") == [
        ("calm", 100, -3, "calm_driving"),
        ("crash", 100, -40, "hard_event"),
        ("deaf", 100, None, "no_accelerometer"),
        ("lent", 100, 9, "other_driver"),
        ("nameless", 100, 2.6, "hard_event"),
        ("silent", 100, None, "no_telemetry"),
    ]
