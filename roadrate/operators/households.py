"""Group drivers into households: connected components linked by shared policies and vehicles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrate.functions.numbers import total
from roadrate.operators.components import connected_components
from roadrate.operators.skew import join_lookup
from roadrate.session import materialize


def compute_household_risk(
    profiles: DataFrame, assignments: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return each driver's household with its member count, vehicle count and mean risk score."""
    user_items = materialize(
        profiles.select(
            "user_id", F.lit("policy").alias("kind"), F.col("policy_id").alias("item")
        )
        .union(assignments.select("user_id", F.lit("vehicle"), "vehicle_id"))
        .distinct()
    )
    # Link all users of an item to its minimum user id, which connects them without generating every pair.
    item_parents = (
        user_items.dropna()
        .groupBy("kind", "item")
        .agg(F.min("user_id").alias("parent"))
    )
    edges = join_lookup(user_items, item_parents, ["kind", "item"]).select(
        F.col("user_id").alias("child"), "parent"
    )
    components = connected_components(edges).withColumnRenamed("child", "user_id")

    vehicle_counts = (
        item_parents.filter(F.col("kind") == "vehicle")
        .groupBy(F.col("parent").alias("user_id"))
        .count()
    )
    members = materialize(
        user_items.select("user_id")
        .distinct()
        .join(components, "user_id", "left")
        .join(vehicle_counts, "user_id", "left")
        .join(
            scores.select(F.col("driver_id").alias("user_id"), "risk_score"),
            "user_id",
            "left",
        )
        .select(
            "user_id",
            F.coalesce("parent", "user_id").alias("household_id"),
            "count",
            "risk_score",
        )
    )
    households = members.groupBy("household_id").agg(
        F.count("*").alias("n_members"),
        total("count").alias("n_vehicles"),
        F.avg("risk_score").alias("household_score"),
    )
    return join_lookup(members, households, "household_id").select(
        "user_id", *households.columns
    )
