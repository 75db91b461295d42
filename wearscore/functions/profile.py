"""Profile-derived model inputs: age, gender code and body-mass index."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wearscore.functions.parsing import nan_to_null


def age(date_of_birth: Column, as_of_year: int | Column) -> Column:
    """``as_of_year`` minus the year in the first four characters of the birth date.

    NULL when those characters are not four digits; birthdays are ignored.
    """
    year = F.substring(date_of_birth, 1, 4)
    base = as_of_year if isinstance(as_of_year, Column) else F.lit(as_of_year)
    return F.when(year.rlike(r"^\d{4}$"), base - year.cast("int")).cast("int")


def gender_code(gender: Column) -> Column:
    """Gender code from a parsed JSON value (variant).

    0 when the value is a list whose first element is exactly the string
    'FEMALE'; 1 for any other value, including the plain string 'FEMALE'
    (its first character is not 'FEMALE'); NULL for NULL or an empty list.
    """
    as_list = F.try_variant_get(gender, "$", "array<variant>")
    first = F.try_variant_get(gender, "$[0]", "string")
    first_kind = F.schema_of_variant(F.try_variant_get(gender, "$[0]", "variant"))
    return (
        F.when(gender.isNull(), F.lit(None))
        .when(as_list.isNotNull() & (F.size(as_list) == 0), F.lit(None))
        .when(as_list.isNotNull() & (first_kind == "STRING") & (first == "FEMALE"), F.lit(0))
        .otherwise(F.lit(1))
        .cast("int")
    )


def bmi(weight: Column, height: Column) -> Column:
    """weight / (height / 100)^2; NULL when either is NULL or height is 0."""
    h = nan_to_null(height) / 100.0
    return F.try_divide(nan_to_null(weight), h * h)
