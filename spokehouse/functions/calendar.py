"""Calendar expressions: date keys, calendar attributes and age bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokehouse.functions.cleanse import col_of


def date_key(d: Column | str) -> Column:
    """Lower-case hex MD5 of the date written yyyy-mm-dd; NULL for NULL."""
    return F.md5(F.date_format(col_of(d), "yyyy-MM-dd"))


def calendar_attributes(d: Column | str) -> list[Column]:
    """Year, month, day, quarter and the full English day and month names."""
    d = col_of(d)
    return [
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMMM").alias("month_name"),
    ]


def completed_years(birth: Column | str, as_of: Column) -> Column:
    """Completed years of age at ``as_of``.

    A 29 February birthday completes on 1 March in non-leap years.
    """
    b = col_of(birth)
    years = F.year(as_of) - F.year(b)
    before_birthday = (F.month(as_of) < F.month(b)) | (
        (F.month(as_of) == F.month(b)) & (F.dayofmonth(as_of) < F.dayofmonth(b))
    )
    return years - F.when(before_birthday, 1).otherwise(0)


def age_band(birth: Column | str, as_of: Column, width: int = 5) -> Column:
    """Label 'a-b' of the band of ``width`` years holding the age; NULL when unknown."""
    age = completed_years(birth, as_of)
    lo = F.floor(age / F.lit(width)).cast("int") * width
    return F.when(col_of(birth).isNotNull(), F.concat(lo.cast("string"), F.lit("-"), (lo + width - 1).cast("string")))


def as_of_date(as_of) -> Column:
    """A date literal from a date, an ISO string, or today when None."""
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")
