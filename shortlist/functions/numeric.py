"""Double-precision arithmetic that returns null for undefined or non-finite results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, lit, log, nanvl, try_divide, when
from pyspark.sql.types import DataType, DoubleType, FloatType

MILLION = 1e6


def column_named(name: str) -> Column:
    """Reference a top-level column by exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def finite(value: Column | str) -> Column:
    """Cast the value to double, returning null if it is NaN or infinite."""
    number = (column_named(value) if isinstance(value, str) else value).cast("double")
    # Infinity times zero is NaN. Unlike a CASE, this lets Spark evaluate the value only once.
    return nanvl(number + number * 0.0, lit(None))


def nan_as_null(value: Column, data_type: DataType) -> Column:
    """Replace NaN with null in floating-point columns; return other types unchanged."""
    return (
        when(~isnan(value), value)
        if isinstance(data_type, (DoubleType, FloatType))
        else value
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning null on division by zero or overflow."""
    return finite(try_divide(numerator, denominator))


def log_millions(amount: Column | str) -> Column:
    """Compute ``ln(1 + amount in millions)`` to compress the long tail of loan amounts."""
    return log(1 + finite(amount) / MILLION)


def round_to_bits(value: Column, bits: int) -> Column:
    """Round to the nearest number with at most ``bits`` significant bits.

    Veltkamp splitting takes only three operations, whereas logarithms would dominate scan time.
    Values large enough to overflow during the split are scaled down first.
    """

    def high_part(number: Column) -> Column:
        product = number * (2.0 ** (53 - bits) + 1)
        return product - (product - number)

    scale = 2.0**512
    rounded_large = high_part(value / scale) * scale
    return when(F.abs(value) < scale, high_part(value)).otherwise(rounded_large)
