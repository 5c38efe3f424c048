"""What differs between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_changes(before: DataFrame, after: DataFrame, by: list[str] = ()) -> DataFrame:
    """``rows_before``, ``rows_after``, and the rows ``added`` and ``removed``: one row, or one for each value of ``by``.

    Whole rows are compared, with NULL equal to NULL, and copies count singly: a
    row with three copies after and one before was added twice. Copies combine
    before the shuffle, so a row may occur any number of times.
    """
    sides = [df.select(*before.columns, F.lit(b).alias("_before"), F.lit(1 - b).alias("_after")) for df, b in ((before, 1), (after, 0))]
    counts = sides[0].unionByName(sides[1]).groupBy(*before.columns).agg(F.sum("_before").alias("_n_before"), F.sum("_after").alias("_n_after"))
    a, b = F.col("_n_after"), F.col("_n_before")
    total = lambda value, name: F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(name)
    return counts.groupBy(*by).agg(
        total(b, "rows_before"), total(a, "rows_after"),
        total(F.greatest(a - b, F.lit(0)), "added"), total(F.greatest(b - a, F.lit(0)), "removed"),
    )
