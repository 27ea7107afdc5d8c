"""Predicates that detect driving events in telemetry points. Missing numeric values must be null."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SAMPLE_SECONDS = 30


@dataclass(frozen=True)
class EventThresholds:
    """Event detection thresholds. Accelerations are in m/s^2; excess speed is a multiple of the speed limit."""

    hard_accel_above: float = 2.5
    hard_brake_below: float = -3.0
    excess_speed_ratio: float = 1.25

    def over_limit(self) -> Column:
        return F.col("speed") > F.col("speed_limit")

    def excess_speed(self) -> Column:
        return F.col("speed") > self.excess_speed_ratio * F.col("speed_limit")

    def hard_accel(self) -> Column:
        return F.col("accel") > self.hard_accel_above

    def hard_brake(self) -> Column:
        return F.col("accel") < self.hard_brake_below

    def hard_event(self) -> Column:
        return self.hard_accel() | self.hard_brake()

    def braking(self) -> Column:
        return F.col("is_brake") > 0

    def night(self) -> Column:
        """Match 22:00 to 05:59. Devices report an unknown hour as a negative value, which is excluded."""
        hour = F.col("hour_of_day")
        return (hour >= 22) | hour.between(0, 5)

    def rush_hour(self) -> Column:
        hour = F.col("hour_of_day")
        return hour.between(7, 9) | hour.between(17, 19)

    def bad_weather(self) -> Column:
        return F.col("rain") > 0

    def by_name(self) -> dict[str, Column]:
        """Return the event predicates, keyed by the name used for their flags and features."""
        return {
            "speed_over_limit": self.over_limit(),
            "excessive_speed": self.excess_speed(),
            "hard_accel": self.hard_accel(),
            "hard_brake": self.hard_brake(),
            "brake_flag": self.braking(),
            "night_driving": self.night(),
            "rush_hour": self.rush_hour(),
            "bad_weather": self.bad_weather(),
        }


STANDARD_EVENT_THRESHOLDS = EventThresholds()
DASHBOARD_EVENT_THRESHOLDS = EventThresholds(excess_speed_ratio=1.2)
LEGACY_EVENT_THRESHOLDS = EventThresholds(
    hard_accel_above=2.0, hard_brake_below=-2.5, excess_speed_ratio=1.2
)


def has_valid_hour() -> Column:
    return F.col("hour_of_day").between(0, 23)
