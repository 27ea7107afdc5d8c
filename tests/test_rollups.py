import numpy as np
import pandas as pd
import pytest

from roadrate.functions.moments import partial_moments, pooled_mean, pooled_std
from roadrate.operators.rollups import roll_up_trips
from tests.support import create_df, point, rows


@pytest.mark.parametrize(("centre", "spread"), [(0.0, 5.0), (1e6, 1e-3), (0.1, 0.0)])
def test_pooled_moments_are_numerically_stable(spark, centre, spread):
    rng = np.random.default_rng(8)
    samples = pd.DataFrame(
        {"part": rng.geometric(0.2, 300), "x": rng.normal(centre, spread, 300)}
    )
    with_nulls_df = spark.createDataFrame(samples).union(
        spark.sql("VALUES (1, NULL), (99, NULL)")
    )
    pooled_df = (
        with_nulls_df.groupBy("part")
        .agg(*partial_moments("x"))
        .agg(pooled_mean("x"), pooled_std("x"))
    )
    assert pooled_df.first() == pytest.approx(
        (samples.x.mean(), samples.x.std()), rel=1e-6, abs=1e-15
    )


@pytest.mark.parametrize(
    ("first", "later"),
    [
        ((0, 9), (1, 2)),
        ((4, 2**31), (4, 2**32 - 1)),
        ((4, 2**32 - 1), (4, 2**32)),
        ((4, -1), (4, 0)),
        ((-(2**31), 2**63 - 1), (2**31 - 1, -(2**63))),
    ],
)
def test_trip_is_assigned_to_driver_of_first_point(spark, first, later):
    sort_keys = {"zoe": first, "ann": later}
    points = [
        point(user_id=user_id, ts=ts, point_id=point_id)
        for user_id, (ts, point_id) in sort_keys.items()
    ]
    assert rows(
        roll_up_trips(create_df(spark, "trips", points)), "user_id", "n_points"
    ) == [("zoe", 2)]
