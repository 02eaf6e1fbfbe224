"""Data checks: not-null and uniqueness, and the report that runs them all.

Each check counts failures with one aggregate per table, so a check over a
huge table is one scan with partial aggregation and one tiny result row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tripmart.schema import QUALITY_REPORT

#: The stock checks: (table, column, check) in report order.
STAGING_CHECKS = (
    ("staging", "trip_id", "not_null"),
    ("staging", "trip_date", "not_null"),
    ("staging", "payment_type", "not_null"),
)
MART_CHECKS = (
    ("daily_mart", "trip_date", "not_null"),
    ("daily_mart", "trip_date", "unique"),
    ("payment_mart", "trip_date", "not_null"),
    ("payment_mart", "payment_type", "not_null"),
)


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL. The empty string is not NULL."""
    return df.where(F.col(column).isNull())


def duplicate_values(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """Non-null values of ``column`` that occur more than once, with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def _as_rows(one_row: DataFrame, table_name: str, checks) -> DataFrame:
    """Turn a one-row frame with a column per check into report rows."""
    return one_row.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(table_name).alias("table_name"),
                        F.lit(c).alias("column_name"),
                        F.lit(k).alias("check_name"),
                        F.coalesce(F.col(f"{k}__{c}"), F.lit(0)).cast(T.LongType()).alias("failures"),
                    )
                    for c, k in checks
                ]
            )
        ).alias("r")
    ).select("r.*")


def check_table(df: DataFrame, table_name: str, checks) -> DataFrame:
    """Failure counts of the given checks on one table, one row per check.

    Not-null failures count NULL rows; a uniqueness failure is a distinct
    non-null value occurring more than once. When a table's checks concern
    a single column that also has a uniqueness check, all of them come from
    one grouping by that column; otherwise the not-null counts come from one
    aggregate and each uniqueness check from its own grouping.
    """
    spark = df.sparkSession
    mine = [(c, k) for (t, c, k) in checks if t == table_name]
    if not mine:
        return spark.createDataFrame([], QUALITY_REPORT)
    unique = [c for c, k in mine if k == "unique"]
    not_null = [c for c, k in mine if k == "not_null"]
    if len(unique) == 1 and set(not_null) <= set(unique):
        c = unique[0]
        per_value = df.groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
        one_row = per_value.agg(
            F.sum(F.when(F.col(c).isNull(), F.col("_n"))).alias(f"not_null__{c}"),
            F.count_if(F.col(c).isNotNull() & (F.col("_n") > 1)).alias(f"unique__{c}"),
        )
        return _as_rows(one_row, table_name, mine)
    parts = []
    if not_null:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"not_null__{c}") for c in not_null])
        parts.append(_as_rows(counts, table_name, [(c, "not_null") for c in not_null]))
    for c in unique:
        dup = duplicate_values(df, c).agg(F.count(F.lit(1)).alias(f"unique__{c}"))
        parts.append(_as_rows(dup, table_name, [(c, "unique")]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_checks(tables: dict[str, DataFrame], checks) -> list[tuple[str, str, str, int]]:
    """Run checks on the named tables and return the report rows.

    The per-table check frames are unioned so all tables are checked in one
    Spark job; only the handful of failure counts reach the driver.
    """
    frames = [check_table(tables[n], n, checks) for n in dict.fromkeys(t for t, _, _ in checks) if n in tables]
    if not frames:
        return []
    combined = frames[0]
    for f in frames[1:]:
        combined = combined.unionByName(f)
    got = {(r.table_name, r.column_name, r.check_name): r.failures for r in combined.collect()}
    return [(t, c, k, int(got[(t, c, k)])) for (t, c, k) in checks if (t, c, k) in got]


def report_frame(spark: SparkSession, rows) -> DataFrame:
    """Report rows as a DataFrame with the report schema."""
    return spark.createDataFrame(list(rows), QUALITY_REPORT)


def failed(rows) -> bool:
    """Whether any check in the report rows failed."""
    return any(r[3] > 0 for r in rows)


def quality_report(staging: DataFrame, build_marts) -> DataFrame:
    """Check staging; only when it passes, build the marts and check them.

    ``build_marts`` is a callable that builds (and may store) the marts and
    returns ``(daily, payment)``; it is not called after a staging failure.
    """
    spark = staging.sparkSession
    rows = run_checks({"staging": staging}, STAGING_CHECKS)
    if not failed(rows):
        daily, payment = build_marts()
        rows += run_checks({"daily_mart": daily, "payment_mart": payment}, MART_CHECKS)
    return report_frame(spark, rows)
