"""Casts that type source columns for the raw and staging layers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

from tripmart.schema import AMOUNT

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_text(c: ColumnOrName) -> Column:
    """Any value as text; integers become plain decimal digits, NULL stays NULL."""
    return _col(c).cast(T.StringType())


def to_long_rounded(c: ColumnOrName, source_type: T.DataType | None = None) -> Column:
    """A number as a 64-bit integer, halves rounded away from zero.

    A plain cast truncates (2.5 would give 2), so fractional input is rounded
    first. Integral input is cast directly. Without a known input type the
    value is rounded, which leaves whole numbers unchanged.
    """
    c = _col(c)
    if isinstance(source_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.cast(T.LongType())
    return F.round(c).cast(T.LongType())


def to_amount(c: ColumnOrName, name: str | None = None, source_type: T.DataType | None = None) -> Column:
    """A distance or amount as ``decimal(38,9)``, rounded half away from zero.

    Floating-point input is taken at its shortest decimal text, so 0.1 + 0.2
    gives 0.300000000. NaN and infinity have no decimal value and fail the
    query instead of silently turning into NULL; text that does not read as a
    number and values above 29 integer digits fail through the ANSI cast.
    """
    c = _col(c)
    if isinstance(source_type, (T.DecimalType, T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.cast(AMOUNT)
    label = name or "amount"
    as_double = c.try_cast(T.DoubleType())
    bad = F.isnan(as_double) | (F.abs(as_double) == F.lit(float("inf")))
    value = c.try_cast(AMOUNT)
    # try_cast plus an explicit error keeps the failure independent of the
    # session's ANSI setting: a present value must have a decimal(38,9) form.
    return (
        F.when(
            c.isNotNull() & (bad | value.isNull()),
            F.raise_error(F.concat(F.lit(f"{label}: no decimal(38,9) form for value "), c.cast(T.StringType()))),
        )
        .otherwise(value)
        .cast(AMOUNT)
    )


def to_timestamp_text(c: ColumnOrName) -> Column:
    """Coerce a timestamp or date-time text to a timestamp (a no-op on timestamps)."""
    return _col(c).cast(T.TimestampType())


def default_category(c: ColumnOrName) -> Column:
    """NULL and the empty string become ``'Unknown'``; all other text is kept exactly."""
    c = _col(c).cast(T.StringType())
    return F.coalesce(F.nullif(c, F.lit("")), F.lit("Unknown"))
