"""Reading trip fields that arrive as text.

The landed feed sends every field as text. A field is either missing (NULL or
empty after trimming surrounding spaces) or must match one strict layout;
anything else makes the line invalid rather than being guessed at.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

from tripmart.schema import AMOUNT

ColumnOrName = Column | str

# Date-time layout: date, ' ' or 'T', time, optional fraction, optional 'Z' or +-HH:MM.
INSTANT_PATTERN = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
_ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})\z"
# Whole numbers: optional sign, digits only (no separators). The cast decides what fits.
INTEGER_PATTERN = r"^[+-]?\d+\z"
# Decimals: optional sign, digits, optional fraction. The cast decides what fits.
AMOUNT_PATTERN = r"^[+-]?\d+(\.\d+)?\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: ColumnOrName) -> Column:
    """Trimmed text, with the empty string turned into NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


# The ``*_from_text`` readers take text that is already trimmed and blank-free
# (see :func:`blank_to_null`) and give the value, or NULL when the text does
# not read in its layout. Keeping trimming in a separate projection keeps the
# expression trees small, which matters for planning wide validations.


def instant_from_text(t: ColumnOrName) -> Column:
    """Instant of trimmed date-time text; no offset means UTC (``'Z'`` is appended)."""
    t = _col(t)
    with_zone = F.concat(t, F.when(t.rlike(_ZONE_SUFFIX), F.lit("")).otherwise(F.lit("Z")))
    return F.when(t.rlike(INSTANT_PATTERN), with_zone.try_cast(T.TimestampType()))


def long_from_text(t: ColumnOrName) -> Column:
    """64-bit integer of trimmed whole-number text."""
    t = _col(t)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(T.LongType()))


def amount_from_text(t: ColumnOrName) -> Column:
    """``decimal(38,9)`` of trimmed decimal text, halves rounded away from zero."""
    t = _col(t)
    return F.when(t.rlike(AMOUNT_PATTERN), t.try_cast(AMOUNT))


def _with_ok(reader, c: ColumnOrName) -> tuple[Column, Column]:
    t = blank_to_null(c)
    value = reader(t)
    return value, t.isNull() | value.isNotNull()


def parse_instant(c: ColumnOrName) -> tuple[Column, Column]:
    """Parse date-time text to an instant.

    Returns ``(value, ok)``: ``value`` is the timestamp or NULL, ``ok`` is
    false when text is present but does not read as a real instant. Text
    without an offset is taken as UTC, whatever the session time zone.
    """
    return _with_ok(instant_from_text, c)


def parse_long_text(c: ColumnOrName) -> tuple[Column, Column]:
    """Parse integer text; returns ``(value, ok)`` as :func:`parse_instant` does."""
    return _with_ok(long_from_text, c)


def parse_amount_text(c: ColumnOrName) -> tuple[Column, Column]:
    """Parse decimal text to ``decimal(38,9)``; returns ``(value, ok)``."""
    return _with_ok(amount_from_text, c)
