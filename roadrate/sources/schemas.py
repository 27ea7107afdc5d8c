"""Schemas for all input tables. IDs are strings to preserve leading zeros."""

SCHEMAS = {
    "trips": """
        point_id bigint, user_id string, trip_id string, ts int, speed double, accel double,
        speed_limit double, is_brake int, lat double, lon double, hour_of_day int, rain int,
        distance_km double, event_time timestamp, received_at timestamp""",
    "trip_uploads": "upload_id bigint, file_name string, received_at timestamp, csv_text string",
    "trip_labels": "trip_id string, user_id string, claim int, severity double, reported_at timestamp",
    "driver_profile": """
        user_id string, policy_id string, first_name string, last_name string, gender string, age int,
        height_cm int, num_drivers int, primary_use string, annual_mileage_declared int,
        prior_claims_count int, tickets_count int, dui_flag int, years_licensed int,
        coverage_level string, num_vehicles int, good_student boolean, current_premium double""",
    "vehicle_assignments": "user_id string, vehicle_id string",
    "vehicle_info": """
        vehicle_id string, make string, model_name string, variant_name string, vehicle_year int,
        airbags int, sensors int, safety_features_count int""",
    "area_context": """
        segment_key string, lat double, lon double, crime_index double, accident_index double,
        repair_cost_index double, parts_availability_index double""",
    "road_segments": """
        segment_key string, from_node bigint, to_node bigint, shape array<struct<lat: double, lon: double>>""",
    "score_feed": """
        score_id bigint, driver_id string, model_name string, scored_at timestamp,
        risk_probability double, risk_score double""",
    "trip_score_feed": """
        trip_id string, scored_at timestamp, p_claim double, log_severity double, risk_score_trip double""",
    "quote_requests": """
        request_id bigint, user_id string, requested_at timestamp,
        applicant struct<age: int, years_licensed: int, vehicle_year: int, coverage_level: string,
            prior_claims: int, dui_flag: boolean, annual_mileage: int, num_vehicles: int,
            good_student: boolean>""",
    "trip_charges": "charge_id bigint, trip_id string, charged_at timestamp, premium double",
    "tier_plans": "plan_name string, tiers_json string",
}

# Alternative source column names, in order of preference.
ALIASES = {
    "trips": {
        "user_id": ("driver_id",),
        "speed_limit": ("limit",),
        "hour_of_day": ("hour",),
    },
    "driver_profile": {
        "user_id": ("driver_id",),
        "annual_mileage_declared": ("annual_mileage",),
        "prior_claims_count": ("prior_claims",),
    },
    "vehicle_info": {
        "model_name": ("model",),
        "variant_name": ("variant",),
        "vehicle_year": ("year",),
    },
    "score_feed": {"driver_id": ("driver_index", "user_id")},
}
