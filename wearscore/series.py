"""Names of the activity series and the daily-table columns built from them."""

from __future__ import annotations

# Upload keys of the seven activity series and their names in the daily table.
SERIES_NAMES: dict[str, str] = {
    "activities-calories": "calories",
    "activities-distance": "distance",
    "activities-steps": "steps",
    "activities-minutesLightlyActive": "lightly_active_minutes",
    "activities-minutesFairlyActive": "moderately_active_minutes",
    "activities-minutesVeryActive": "very_active_minutes",
    "activities-minutesSedentary": "sedentary_minutes",
}

# Series summarised by daily max, min and mean.
STATS_SERIES: tuple[str, ...] = ("calories", "distance")

# Once-a-day series summarised by the day's first value.
FIRST_SERIES: tuple[str, ...] = (
    "steps",
    "lightly_active_minutes",
    "moderately_active_minutes",
    "very_active_minutes",
    "sedentary_minutes",
)

# The series whose days make up each user's calendar.
SPINE_SERIES = "calories"

# Sleep stages whose minutes become daily columns.
SLEEP_MINUTE_STAGES: tuple[str, ...] = ("deep", "light", "rem", "wake")

HEART_COLUMNS: tuple[str, ...] = (
    "resting_heart_rate",
    "heart_rate_bpm_min",
    "heart_rate_bpm_max",
    "heart_rate_bpm_mean",
)

PROFILE_COLUMNS: tuple[str, ...] = ("age", "gender", "weight", "height", "bmi")


def stats_columns() -> list[str]:
    return [f"{s}_{agg}" for s in STATS_SERIES for agg in ("max", "min", "mean")]


def sleep_columns() -> list[str]:
    return ["minutes_asleep", "efficiency"] + [
        f"levels_summary_{s}_minutes" for s in SLEEP_MINUTE_STAGES
    ]


def joined_columns() -> list[str]:
    """Feature columns of the joined daily table, in order, before the profile."""
    return stats_columns() + list(FIRST_SERIES) + list(HEART_COLUMNS) + sleep_columns()


def daily_feature_columns() -> list[str]:
    """All feature columns of the daily table, in order."""
    return joined_columns() + list(PROFILE_COLUMNS)


def feature_column(name: str) -> str:
    """Daily-table column of a configured feature; dotted sleep paths use underscores."""
    return name.replace(".", "_")
