"""Parse numbers stored in string columns. Invalid input returns null, so one malformed row cannot fail a batch job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.functions.columns import ColumnOrName

UNSIGNED_DECIMAL_PATTERN = r"[0-9]{1,8}(?:\.[0-9]{1,6})?"
DECIMAL_TYPE = "decimal(14,6)"


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def text_number(text: ColumnOrName, blank: int | None = None) -> Column:
    """Parse up to 18 digits as a bigint, ignoring surrounding spaces. Non-null blank strings return ``blank``."""
    trimmed = F.trim(text)
    parsed = F.when(trimmed.rlike(r"\A[0-9]{1,18}\z"), trimmed.try_cast("bigint"))
    return parsed if blank is None else parsed.when(trimmed == "", blank)


def text_decimal(text: ColumnOrName) -> Column:
    """Parse an optionally negative decimal with up to 8 integer and 6 fractional digits, without precision loss."""
    trimmed = F.trim(text)
    return F.when(
        trimmed.rlike(rf"\A-?{UNSIGNED_DECIMAL_PATTERN}\z"),
        trimmed.try_cast(DECIMAL_TYPE),
    )


def to_whole_amount(text: ColumnOrName) -> Column:
    """Round a monetary amount to cents, then truncate to an integer: 20.75 becomes 20 and 20.999 becomes 21."""
    return F.round(text_decimal(text), 2).cast("int")
