"""Column expressions shared by the operators.

All helpers return ``Column`` objects so that they stay inside whole-stage
code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Units accepted by time thresholds, in seconds.
TIME_UNITS = {"seconds": 1, "minutes": 60, "hours": 3600}


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, halves to even, on the binary value.

    ``rint(x * 10^d) / 10^d`` gives the same result as NumPy and pandas,
    including cases such as 0.285 whose binary value lies below the half.
    """
    scale = float(10 ** digits)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def nan_to_null(c: str | Column) -> Column:
    """Treat NaN as missing, the way pandas does."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def epoch_ntz() -> Column:
    return F.expr(EPOCH_NTZ)


def epoch_micros(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp, zone-free."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), col_of(c))


def micros_to_ntz(c: str | Column) -> Column:
    """Inverse of :func:`epoch_micros`."""
    return F.timestamp_add("MICROSECOND", col_of(c).cast("long"), epoch_ntz())


def truncate_ntz(c: str | Column, unit_micros: int) -> Column:
    """Start of the fixed-width bucket (hour, minute...) holding the time."""
    m = epoch_micros(c)
    return micros_to_ntz(F.floor(m / F.lit(unit_micros)) * F.lit(unit_micros))


def day_start(c: str | Column) -> Column:
    """Midnight of the calendar day, as ``timestamp_ntz``."""
    return F.to_date(col_of(c)).cast("timestamp_ntz")


def week_ending_sunday(c: str | Column) -> Column:
    """Midnight of the Sunday that closes the Monday-to-Sunday week."""
    d = F.to_date(col_of(c))
    return F.date_add(F.date_sub(d, F.weekday(d)), 6).cast("timestamp_ntz")


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Fractional hours from ``start`` to ``end`` (negative when earlier)."""
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(float(MICROS_PER_HOUR))


def finite(c: str | Column) -> Column:
    """The value as a double, null for NaN and infinities."""
    v = nan_to_null(c).cast("double")
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def exact_amount(c: str | Column) -> Column:
    """A finite value as a decimal with ten decimal places, null when it is too
    large for one (from 1e28 up)."""
    return finite(c).try_cast("decimal(38,10)")


def exact_sum(c: str | Column) -> Column:
    """Sum of the finite values, returned as double.

    Summing doubles gives results that depend on the order of the rows and
    so on the partitioning.  Summing decimals is exact and is rounded to
    double once.  Sums with a value too large for a decimal add doubles.
    """
    fits = F.count(exact_amount(c)) == F.count(finite(c))
    return F.coalesce(F.when(fits, F.try_sum(exact_amount(c)).cast("double")), F.sum(finite(c)))


def sql_name(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def require_columns(df: DataFrame, columns, what: str = "input") -> None:
    """Fail with the missing names when ``df`` lacks any required column."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    """A 64-bit hash of the key columns mixed with a seed.

    The value depends only on the seed and the key, never on partitioning
    or row order, so samples built on it are repeatable on any cluster.
    """
    return F.xxhash64(F.lit(int(seed)), *[col_of(c) for c in cols])


def unit_hash(seed: int, *cols: str | Column) -> Column:
    """Seeded hash mapped to a double in [0, 1)."""
    h = seeded_hash(seed, *cols)
    return (F.pmod(h, F.lit(1 << 53)).cast("double")) / F.lit(float(1 << 53))
