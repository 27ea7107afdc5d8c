import pytest
from roadrate.functions.bands import PROBABILITY_CATEGORY, SCORE_CATEGORY
from roadrate.plans import policies, trips
from roadrate.session import create_local_df
from roadrate.statements import build_statement
from tests.support import data_dir, collect_by_key, rows, run_sql

# Reference quotes: inputs (score, age, prior claims), then expected annual premium, monthly premium and tier.
KNOWN_QUOTES = [
    (14.41, 55, 1, 1059.94, 88.33, "Preferred Plus"),
    (31.33, 45, 0, 1071.91, 89.33, "Preferred"),
    (49.78, 70, 0, 1279.56, 106.63, "Preferred"),
    (48.51, 35, 0, 1206.28, 100.52, "Preferred"),
    (61.19, 55, 0, 1152.37, 96.03, "Standard"),
    (42.42, 50, 0, 1114.49, 92.87, "Preferred"),
    (31.17, 45, 1, 1163.63, 96.97, "Preferred"),
    (29.29, 22, 0, 1371.87, 114.32, "Standard"),
    (6.85, 18, 0, 1559.3, 129.94, "Standard"),
    (19.83, 30, 0, 1096.15, 91.35, "Preferred"),
]


@pytest.mark.parametrize(
    ("bands", "expected"),
    [
        (SCORE_CATEGORY, {-0.1: None, 0.0: "Very Low", 20.0: "Very Low", 20.01: "Low"}),
        (SCORE_CATEGORY, {100.0: "Very High", 101.0: None}),
        (
            PROBABILITY_CATEGORY,
            {
                -1.0: None,
                0.2: "Low",
                0.5: "Medium",
                0.8: "High",
                1.1: "Very High",
                None: None,
            },
        ),
    ],
)
def test_band_upper_bound_is_inclusive(spark, bands, expected):
    df = create_local_df(spark, list(zip(expected)), "x double")
    assert collect_by_key(df.withColumn("band", bands.of("x")), "x", "band") == expected


def test_rate_calibration_meets_target_loss_ratio_with_single_scaling_factor(spark):
    input_dir = data_dir("sf0.01")
    rates = policies.capped_rate_calibration(spark, input_dir).toPandas()
    losses = (
        run_sql(input_dir, build_statement("driver_losses"))
        .to_pandas()
        .merge(rates, on="driver_id")
    )
    assert rates.target_met.all()
    assert losses.loss.sum() / rates.calibrated_premium.sum() == pytest.approx(
        0.75, abs=1e-8
    )
    factor = (rates.calibrated_premium / rates.indicated_premium)[
        rates.calibrated_premium.between(601, 3499)
    ].mean()
    assert list(rates.calibrated_premium) == pytest.approx(
        list((factor * rates.indicated_premium).clip(600, 3500))
    )


def test_logs_warning_for_each_invalid_tier_plan(spark, odd_dir, caplog):
    priced_df = trips.custom_tier_pricing(spark, odd_dir)
    warning_args = sorted(
        record.args for record in caplog.records if record.levelname == "WARNING"
    )
    assert warning_args == rows(
        priced_df.where("used_default").select("plan_name").distinct()
    )
    assert len(warning_args) == 11
