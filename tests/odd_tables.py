"""Small, deliberately dirty input tables for edge-case tests. All names, IDs and files are synthetic.

The data includes band boundary values, repeated and tied values, nulls, out-of-range values, and
duplicate and out-of-order rows. It is also skewed: one fleet account holds a third of the points.
"""

import json
import random
from datetime import timedelta

from tests.support import INF, NAN, at, point

DRIVERS = ["fleet", "007", "Ann", "ann", "zoë", "", *[f"d{i:02}" for i in range(44)]]
VEHICLES = [f"v{i:02}" for i in range(45)]


def generate_edge_case_tables(seed: int = 5) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_replace(default, *edge_cases):
        return default if rng.random() < 0.85 else choice(edge_cases)

    def duplicate_and_shuffle(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 8) + [rows[0]] * 5
        return rng.sample(rows, len(rows))

    def generate_person() -> dict:
        return {
            "age": choice(
                [
                    None,
                    0,
                    15,
                    16,
                    18,
                    20,
                    21,
                    24,
                    25,
                    26,
                    35,
                    36,
                    50,
                    51,
                    65,
                    66,
                    100,
                    101,
                ]
            ),
            "years_licensed": choice([None, -1, 2, 3, 9, 10, 40]),
            "coverage_level": choice(
                [None, "standard", "liability_only", "comprehensive", "Comprehensive"]
            ),
            "num_vehicles": choice([None, 1, 2]),
            "good_student": choice([None, True, False]),
        }

    mileages = [None, -5, 4999, 5000, 12000, 25000, 25001, 999_999]
    years = [
        None,
        0,
        1989,
        1990,
        2005,
        2009,
        2010,
        2013,
        2014,
        2015,
        2018,
        2019,
        2020,
        2022,
        2023,
        2025,
        2026,
        2205,
    ]

    trips, labels, trip_scores = [], [], []
    for driver in DRIVERS[:-3]:
        risk_level = rng.random()
        for _ in range(140 if driver == "fleet" else choice([1, 4, 5, 6, 8, 9])):
            start = at(hours=rng.randrange(-1400, 2000))
            trip_id = maybe_replace(
                f"{driver}_{int(start.timestamp())}", f"undated{rng.randrange(10**6)}x"
            )
            delay = timedelta(hours=maybe_replace(0, 24, -24, 24.001, -25, 400))
            for ts in rng.choices(
                [0, 1, 2, 3, 4, 10, 14, 29, 30, 121, 4095, 4096, 9000],
                k=choice([1, 3, 6]),
            ):
                event_time = start + timedelta(seconds=30 * ts)
                trips.append(
                    point(
                        user_id=maybe_replace(
                            driver, None, f" {driver}  ", choice(DRIVERS[:-3])
                        ),
                        trip_id=maybe_replace(trip_id, trip_id, None),
                        ts=ts,
                        speed=maybe_replace(
                            round(rng.uniform(5, 45 + 40 * risk_level), 1),
                            None,
                            NAN,
                            INF,
                            -1.0,
                            0.0,
                            43.75,
                        ),
                        accel=maybe_replace(
                            round(rng.gauss(0, 1 + 2 * risk_level), 1),
                            None,
                            NAN,
                            -INF,
                            2.5,
                            -3.0,
                        ),
                        speed_limit=maybe_replace(35.0, None, NAN, 0.0, 70.0),
                        is_brake=choice([0, 0, 1, None, 2]),
                        lat=maybe_replace(
                            40 + rng.randrange(40) / 1000, None, NAN, 90.0, 90.004, 0.0
                        ),
                        lon=maybe_replace(
                            -75 + rng.randrange(40) / 1000,
                            None,
                            INF,
                            -180.0,
                            214.7,
                            0.0,
                        ),
                        hour_of_day=maybe_replace(rng.randrange(24), None, -1, 24),
                        rain=choice([0, 0, 0, 1, None]),
                        distance_km=(
                            None if driver == "007" else maybe_replace(0.5, None, NAN)
                        ),
                        event_time=maybe_replace(event_time, event_time, None),
                        received_at=event_time + delay,
                    )
                )
            for _ in range(choice([0, 1, 1, 1, 2])):
                labels.append(
                    {
                        "trip_id": trip_id,
                        "user_id": maybe_replace(driver, driver, "stranger"),
                        "claim": maybe_replace(
                            int(rng.random() < risk_level / 2), None, 2, -1
                        ),
                        "severity": maybe_replace(
                            round(rng.uniform(0, 900), 2), None, NAN, 0.0
                        ),
                        "reported_at": maybe_replace(
                            start + timedelta(days=rng.randrange(200)),
                            None,
                            at(days=28, hours=12),
                        ),
                    }
                )
            if rng.random() < 0.9 and all(
                score["trip_id"] != trip_id for score in trip_scores
            ):
                trip_scores.append(
                    {
                        "trip_id": trip_id,
                        "scored_at": start,
                        "p_claim": maybe_replace(
                            rng.randrange(21) / 20, None, NAN, -0.1, 1.1, rng.random()
                        ),
                        "log_severity": maybe_replace(
                            rng.uniform(4, 9), None, NAN, -0.4
                        ),
                        "risk_score_trip": maybe_replace(
                            5.0 * rng.randrange(21), None, NAN
                        ),
                    }
                )

    profiles = [
        generate_person()
        | {
            "user_id": driver,
            "policy_id": f"p{rng.randrange(60)}",
            "first_name": choice([None, "", " Ada ", "李"]),
            "last_name": choice([None, "", "de la Vega"]),
            "gender": choice([None, "female", "Female", "male", "unknown", "x.y `z`"]),
            "primary_use": choice([None, "commute", "pleasure"]),
            "height_cm": None,
            "num_drivers": 2,
            "annual_mileage_declared": choice(mileages),
            "prior_claims_count": choice([None, -1, 0, 1, 9]),
            "tickets_count": choice([None, 0, 1, 5]),
            "dui_flag": choice([None, 0, 0, 1, 2]),
            "current_premium": choice([None, NAN, 0.0, 300.0, 1100.0, 9000.0]),
        }
        for driver in DRIVERS
        if driver not in ("d01", "d02")
    ]
    vehicles = [
        {
            "vehicle_id": vehicle,
            "make": choice(["Alto", "alto", "Brava"]),
            "model_name": f"m{rng.randrange(12)}",
            "variant_name": f"trim of {vehicle}",
            "vehicle_year": choice(years),
            "airbags": choice([None, 0, 2, 7]),
            "sensors": choice([None, 0, 1, 4]),
            "safety_features_count": choice([None, 0, 3]),
        }
        for vehicle in VEHICLES[2:]
    ]
    areas = [
        {
            "segment_key": f"s{i}",
            "lat": maybe_replace(40 + rng.randrange(30) / 1000, 90.0),
            "lon": -75 + rng.randrange(40) / 1000,
            "crime_index": choice([None, 20.0, 70.0, 95.5]),
            "accident_index": choice([NAN, 80.0, 130.0, 171.3]),
            "repair_cost_index": choice([None, 0.9, 1.2, 1.45]),
            "parts_availability_index": choice([INF, 1.0]),
        }
        for i in range(24)
    ]
    scores = [
        {
            "score_id": score_id,
            "driver_id": maybe_replace(
                choice(DRIVERS[:42]), "fleet", " ann", "stranger"
            ),
            "model_name": choice(["north", "south"]) if score_id else "lonely",
            "scored_at": at(days=rng.randrange(4)),
            "risk_probability": choice(
                [
                    None,
                    NAN,
                    -1.0,
                    0.0,
                    0.2,
                    0.5,
                    0.8,
                    1.0,
                    1.2,
                    0.03125,
                    round(rng.random(), 4),
                ]
            ),
            "risk_score": choice(
                [
                    None,
                    None,
                    None,
                    NAN,
                    -1.0,
                    -0.05,
                    20.0,
                    25.0,
                    50.0,
                    75.0,
                    100.0,
                    250.0,
                ]
            ),
        }
        for score_id in range(200)
    ]
    requests = [
        {
            "request_id": request_id,
            "user_id": maybe_replace(choice(DRIVERS), None, "fleet", " ann"),
            "requested_at": at(
                days=rng.randrange(-1, 5), seconds=choice([-1, 0, 1, 7200])
            ),
            "applicant": maybe_replace(
                generate_person()
                | {
                    "vehicle_year": choice(years),
                    "prior_claims": choice([None, 0, 2]),
                    "dui_flag": choice([None, True, False]),
                    "annual_mileage": choice(mileages),
                },
                None,
            ),
        }
        for request_id in range(150)
    ]
    csv_texts = [
        None,
        "",
        "user_id,trip_id,speed",
        "\N{BOM}USER_ID, Trip_Id ,limit,hour,firmware\r\n007, t1 ,35,7,x\r\n\r\n007,t1,35,7,x\r\n,t1,1,1,x\r\n",
        "speed,speed,user_id,trip_id\n+.5,9,a,t\n5.,9,a,t\n1E1,9,a,t\nNaN,9,a,t\n1e999,9,a,t\n0x10,9,a,t\n1d,9,a,t\n",
        "user_id,trip_id,ts\na,t\na,t,1,2\n \n,,\na,t,٣\na,t,\t1\na,t,1\r",
        "\nuser_id,trip_id\nlonely",
    ]
    tier = {"name": "Flat", "prob_lo": 0, "prob_hi": 0.5, "mult": 3}
    inner_tier = tier | {"name": "Inner", "prob_lo": 0.2, "mult": 0.1}
    plans = {
        "overlaps and gaps": json.dumps([inner_tier, tier, tier | {"mult": 1}]),
        "beyond the range": json.dumps(
            [tier | {"prob_lo": -5, "prob_hi": 1, "note": []}, tier | {"name": "Top"}]
        ),
        "number as text": json.dumps([tier | {"mult": "1.1"}]),
        "name as number": json.dumps([tier | {"name": 7}]),
        "flag as number": json.dumps([tier | {"mult": True}]),
        "field missing": json.dumps([tier, {"name": "Half"}]),
        "null element": json.dumps([tier, None]),
        "bare object": json.dumps(tier),
        "cut off": json.dumps([tier])[:-1],
        "trailing junk": json.dumps([tier]) + " etc",
        "empty": "[]",
        "blank": "",
        "absent": None,
    }
    tables = {
        "trips": trips,
        "trip_labels": labels,
        "trip_score_feed": trip_scores,
        "driver_profile": profiles,
        "vehicle_assignments": [
            {"user_id": choice(DRIVERS), "vehicle_id": choice(VEHICLES)}
            for _ in range(70)
        ],
        "vehicle_info": vehicles,
        "area_context": areas,
        "score_feed": scores,
        "quote_requests": requests,
        "trip_uploads": [
            {
                "upload_id": upload_id,
                "file_name": "trips.csv",
                "received_at": at(),
                "csv_text": text,
            }
            for upload_id, text in enumerate(csv_texts)
        ],
    }
    tier_plans = [
        {"plan_name": name, "tiers_json": text} for name, text in plans.items()
    ]
    return {name: duplicate_and_shuffle(rows) for name, rows in tables.items()} | {
        "tier_plans": tier_plans
    }
