"""Declarative column checks compiled to Spark aggregates.

A check passes with 0 failures. ``not_null`` counts NULL rows, ``unique``
counts distinct non-NULL values that occur more than once, and
``accepted_values`` counts distinct non-NULL values outside the list. All
``not_null`` and ``accepted_values`` checks of one table share one
aggregate pass; each ``unique`` check is one grouping whose partial
aggregation combines map-side, so a hot value costs one row per task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ("model", "column_name", "check", "failures")


@dataclass(frozen=True)
class Check:
    column: str
    kind: str  # not_null | unique | accepted_values
    values: tuple[str, ...] = field(default=())


def not_null(*cols: str) -> list[Check]:
    return [Check(c, "not_null") for c in cols]


def unique(*cols: str) -> list[Check]:
    return [Check(c, "unique") for c in cols]


def accepted(col: str, *values: str) -> Check:
    return Check(col, "accepted_values", tuple(values))


def _report_row(model: str, check: Check, failures) -> list:
    return [F.lit(model).alias("model"), F.lit(check.column).alias("column_name"),
            F.lit(check.kind).alias("check"), failures.cast("long").alias("failures")]


def run_checks(model: str, df: DataFrame, checks: list[Check]) -> DataFrame:
    """One report row per check: (model, column_name, check, failures)."""
    parts: list[DataFrame] = []
    single = [c for c in checks if c.kind in ("not_null", "accepted_values")]
    if single:
        aggs = []
        for i, c in enumerate(single):
            col = F.col(c.column)
            if c.kind == "not_null":
                aggs.append(F.count_if(col.isNull()).alias(f"_f{i}"))
            else:
                aggs.append(F.count_distinct(F.when(~col.isin(*c.values), col)).alias(f"_f{i}"))
        pass_df = df.agg(*aggs)
        parts.append(
            pass_df.select(F.explode(F.array(*[
                F.struct(*_report_row(model, c, F.col(f"_f{i}"))) for i, c in enumerate(single)
            ])).alias("r")).select("r.*")
        )
    for c in checks:
        if c.kind == "unique":
            repeated = (
                df.where(F.col(c.column).isNotNull()).groupBy(c.column).count().where(F.col("count") > 1)
                .agg(F.count(F.lit(1)).alias("_f"))
            )
            parts.append(repeated.select(*_report_row(model, c, F.col("_f"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_repeats(model: str, df: DataFrame, key: str) -> DataFrame:
    """Repeated non-NULL keys: distinct repeated values and rows beyond the first."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1)
    return counts.agg(
        F.count(F.lit(1)).cast("long").alias("repeated_keys"),
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("extra_rows"),
    ).select(F.lit(model).alias("model"), F.lit(key).alias("column_name"), "repeated_keys", "extra_rows")


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
