"""Column expressions for rounding and monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, greatest, lit, log10, when

from millrace.functions.names import as_column

# Amounts parsed directly into this type are rounded only once, half away from zero.
MONEY_TYPE = "decimal(19,2)"


def round_significant(value: Column | str, sig_figs: int) -> Column:
    """Round a double to ``sig_figs`` significant figures, half away from zero."""
    value = as_column(value)
    shift = lit(sig_figs - 1) - floor(log10(F.abs(value)))
    # Negative powers of ten are inexact, so scale by a positive power in either direction.
    multiplier = F.pow(10, greatest(shift, lit(0)))
    divisor = F.pow(10, greatest(-shift, lit(0)))
    # The inner round absorbs floating-point error, so 1.255 (stored as 1.25499...) is treated as a tie.
    digits = F.round(F.round(value * multiplier / divisor, max(13 - sig_figs, 0)))
    return when(value == 0, 0.0).otherwise(digits * divisor / multiplier)


def to_cents(amount: Column | str) -> Column:
    """Convert a decimal amount to cents, returning null on 64-bit overflow."""
    return (as_column(amount).try_cast(MONEY_TYPE) * 100).try_cast("bigint")
