"""Current profile per user and the profile columns the model takes.

The current profile is the snapshot with the greatest ``(captured_at,
profile_id)``. That rule is a ``max`` over a struct: associative, commutative
and idempotent, so merging snapshot batches into a stored table in any split,
or twice, gives the same table as one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearscore.functions.profile import age, bmi, gender_code

PROFILE_SNAPSHOT_COLUMNS = (
    "profile_id",
    "captured_at",
    "date_of_birth",
    "gender_json",
    "weight",
    "height",
)


def current_profiles(snapshots: DataFrame) -> DataFrame:
    """One row per user: the latest capture, ties broken by the greater profile id."""
    latest = snapshots.groupBy("user_id").agg(
        F.max(F.struct("captured_at", "profile_id", *PROFILE_SNAPSHOT_COLUMNS[2:])).alias("p")
    )
    return latest.select(
        "user_id", *[F.col(f"p.{c}").alias(c) for c in PROFILE_SNAPSHOT_COLUMNS]
    )


def profile_columns(date_of_birth: Column, gender: Column, weight: Column,
                    height: Column, as_of_year: int | Column) -> list[Column]:
    """The five model inputs from raw profile fields (``gender`` as a variant)."""
    w = weight.cast("double")
    h = height.cast("double")
    return [
        age(date_of_birth, as_of_year).alias("age"),
        gender_code(gender).alias("gender"),
        w.alias("weight"),
        h.alias("height"),
        bmi(w, h).alias("bmi"),
    ]


def profile_features(current: DataFrame, as_of_year: int,
                     keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """age, gender, weight, height and bmi from current profiles, one row per user."""
    return current.select(
        *keys,
        *profile_columns(
            F.col("date_of_birth"),
            F.try_parse_json("gender_json"),
            F.col("weight"),
            F.col("height"),
            as_of_year,
        ),
    )
