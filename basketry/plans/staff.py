"""Staff analyses: experience and tenure."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from basketry.functions.dates import days_between
from basketry.plans.common import resolve_as_of


def employee_experience(employees: DataFrame, as_of=None) -> DataFrame:
    """Every employee plus ``years_of_experience`` = days since joining / 365.

    Unrounded and ignoring leap years; negative for a future joining date
    and NULL without one.  ``as_of`` defaults to today's UTC date.
    """
    ref = resolve_as_of(as_of)
    return employees.withColumn(
        "years_of_experience", days_between("joining_date", ref).cast("double") / F.lit(365.0))


def employee_tenure_by_department(employees: DataFrame, as_of=None) -> DataFrame:
    """Headcount, dated headcount and mean years of experience per department."""
    exp = employee_experience(employees, as_of)
    return exp.groupBy("department").agg(
        F.count(F.lit(1)).alias("employees"),
        F.count("joining_date").alias("dated"),
        F.avg("years_of_experience").alias("mean_years"))
