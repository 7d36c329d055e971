"""Missing values, rounding and number formatting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    expr,
    format_number,
    length,
    lit,
    nanvl,
    regexp_replace,
    repeat,
    rpad,
    substr,
    substring_index,
    translate,
    when,
)

from smogcast.schema import MEASURE_COLUMNS


def nan_as_null(value: Column) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return nanvl(value, lit(None))


def normalize_nans(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all measure columns, so missing values have one representation.

    Multiplication, unlike `nanvl`, lets Spark push downstream null filters down to the file scan.
    """
    return df.withColumns(
        {x: expr(f"{x} * if(isnan({x}), null, 1d)") for x in MEASURE_COLUMNS}
    )


def round_to_tenth(value: Column) -> Column:
    """Round the exact binary value to one decimal place, using round-half-to-even.

    50.05 rounds to 50.0 and 150.05 to 150.1. `round` and `bround` use the decimal string
    representation instead, which can move a forecast into another health category.
    """
    return translate(format_number(nan_as_null(value), 1), ",", "").try_cast("double")


def decimal_text(value: Column) -> Column:
    """Format `value` as the shortest round-trip decimal, with a fractional part and no exponent."""
    text = value.cast("string")
    sign = when(value < 0, "-").otherwise("")
    digits = regexp_replace(substring_index(text, "E", 1), r"[-.]|0$", "")
    n_int_digits = substring_index(text, "E", -1).try_cast("int") + 1
    small_text = concat(sign, lit("0."), repeat(lit("0"), -n_int_digits), digits)
    fraction = when(length(digits) > n_int_digits, substr(digits, n_int_digits + 1))
    large_text = concat(
        sign, rpad(digits, n_int_digits, "0"), lit("."), fraction.otherwise("0")
    )
    return (
        when(~text.contains("E"), text)
        .when(n_int_digits <= 0, small_text)
        .otherwise(large_text)
    )
