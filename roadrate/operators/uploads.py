"""Parse uploaded telemetry CSV files, each with its own header, into rows with a fixed schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrate.functions.numbers import finite_or_null

ID_FIELDS = ("user_id", "trip_id")
NUMBER_FIELDS = (
    "ts",
    "speed",
    "accel",
    "speed_limit",
    "is_brake",
    "lat",
    "lon",
    "hour_of_day",
    "rain",
)
FIELDS = (*ID_FIELDS, *NUMBER_FIELDS)
HEADER_ALIASES = {"limit": "speed_limit", "hour": "hour_of_day"}

OK = "ok"
NO_KEY = "no_key"
MALFORMED = "malformed"

_DECIMAL_NUMBER = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"


def has_data_line() -> Column:
    """Check whether a file has a non-empty line after its header."""
    return F.col("csv_text").rlike(r"\n(?!\r?\n|\z)")


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse each file into one row per non-empty data line, with its `status`, `FIELDS` and `raw_line`.

    The status is `MALFORMED` if the field count differs from the header's, and `NO_KEY` if `user_id`
    or `trip_id` is missing. Non-numeric values in numeric fields become null.
    """
    lines = F.split(F.regexp_replace("csv_text", r"\A\x{FEFF}", ""), r"\r?\n")
    header = F.transform(F.split(F.col("lines")[0], ","), _normalize_header)
    positions = F.array(
        [
            F.nullif(F.array_position("header", name), F.lit(0)).cast("int")
            for name in FIELDS
        ]
    )
    data_lines = (
        uploads.select("upload_id", lines.alias("lines"))
        .withColumn("header", header)
        .select(
            "upload_id",
            "lines",
            F.size("header").alias("width"),
            positions.alias("positions"),
        )
        .select(
            "upload_id",
            "width",
            "positions",
            F.posexplode_outer("lines").alias("index", "raw_line"),
        )
        .filter((F.col("index") > 0) & (F.col("raw_line") != ""))
        .withColumn("cells", F.split("raw_line", ","))
    )

    is_well_formed = F.size("cells") == F.col("width")
    raw_fields = {
        name: F.when(
            is_well_formed, F.trim(F.try_element_at("cells", F.col("positions")[index]))
        )
        for index, name in enumerate(FIELDS)
    }
    parsed_fields = {
        **{name: F.nullif(name, F.lit("")) for name in ID_FIELDS},
        **{
            name: F.when(
                F.col(name).rlike(_DECIMAL_NUMBER), F.col(name).try_cast("double")
            )
            for name in NUMBER_FIELDS
        },
    }
    status = (
        F.when(~is_well_formed, MALFORMED)
        .when(F.isnull("user_id") | F.isnull("trip_id"), NO_KEY)
        .otherwise(OK)
    )
    return (
        data_lines.withColumns(raw_fields)
        .withColumns(parsed_fields)
        .select(
            "upload_id",
            (F.col("index") + 1).alias("line_no"),
            status.alias("status"),
            *ID_FIELDS,
            *[finite_or_null(name).alias(name) for name in NUMBER_FIELDS],
            "raw_line",
        )
    )


def _normalize_header(heading: Column) -> Column:
    name = F.lower(F.trim(heading))
    return F.coalesce(
        *[F.when(name == alias, field) for alias, field in HEADER_ALIASES.items()], name
    )
