"""Reading provider number text and the null rules around it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Providers' missing-value code for chemistry amounts.
MISSING_AMOUNT = -9999.0
# Gauge files' missing-value code for discharge.
MISSING_FLOW = -999999.0


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_settled(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add column ``name``, computed once per row however many filters and joins use it.

    The optimizer copies the expression of an ordinary column into every filter on it, again for each
    mention inside the expression; reading a text would then take most of a job's time.  It never
    copies what a generator gives.
    """
    return df.drop(name).select("*", F.explode(F.array(value)).alias(name))


def strip(c) -> Column:
    """Remove outer white space (any kind, not only blanks)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def parse_number(c) -> Column:
    """Text as a double: a plain decimal number with optional outer white space, else NULL.

    Blanks, codes such as NA or <LOD, NaN and Infinity do not match the pattern, and numbers too
    large for a double are no finite number either.
    """
    inner = NUMBER_PATTERN[1:-1]
    number = F.regexp_extract(col_of(c), r"^\s*(" + inner + r")\s*$", 1).try_cast("double")
    return F.when(F.abs(number) < F.lit(float("inf")), number)


def amount_value(c) -> Column:
    """Chemistry amount text as a number, with the -9999 missing code turned into NULL."""
    return F.nullif(parse_number(c), F.lit(MISSING_AMOUNT))


def is_malformed(c) -> Column:
    """True for text that is present and not blank but does not read as a number."""
    return ~col_of(c).rlike(r"^\s*$") & parse_number(c).isNull()


def clean_flow(c) -> Column:
    """Discharge negative-value policy: NULL/NaN and the missing code give NULL, other negatives 0."""
    flow = col_of(c)
    return (F.when(flow.isNull() | F.isnan(flow) | (flow == F.lit(MISSING_FLOW)), F.lit(None).cast("double"))
            .when(flow < 0, F.lit(0.0))
            .otherwise(flow))


def null_if_nan(c) -> Column:
    value = col_of(c)
    return F.when(~F.isnan(value), value)


def safe_divide(a, b) -> Column:
    """a / b, NULL when either is NULL or b is zero (never an error, never infinity)."""
    return F.try_divide(col_of(a), F.when(col_of(b) != 0, col_of(b)))
