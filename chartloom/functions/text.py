"""String helpers that follow the source system's semantics: comparisons ignore case and padding."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.columns import ColumnOrName, col, case_when


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def as_text(value: ColumnOrName, default: str | None = None) -> Column:
    """Cast an ID or flag to string, replacing null with ``default``."""
    text = col(value).cast("string")
    return text if default is None else F.coalesce(text, F.lit(default))


def has_text(text: ColumnOrName) -> Column:
    """Return true if the string is not blank. Null input returns null, which filters and ``when`` treat as false."""
    return F.rtrim(text) != ""


def present(text: ColumnOrName) -> Column:
    """Return the string unchanged, or null if it is blank."""
    return F.when(has_text(text), col(text))


def first_non_blank(*columns: ColumnOrName) -> Column:
    """Return the first non-blank string, or null if there is none."""
    return F.coalesce(*map(present, columns))


def piece(prefix: str, text: ColumnOrName, suffix: str = "") -> Column:
    """Build an optional label part: the string wrapped in ``prefix`` and ``suffix``, or ``''`` if null or blank."""
    return null_to_empty(F.concat(F.lit(prefix), present(text), F.lit(suffix)))


def match_key(text: ColumnOrName) -> Column:
    """Normalize a string for comparisons and joins by lowercasing it and trimming trailing spaces."""
    return F.lower(F.rtrim(text))


def matches(text: ColumnOrName, *values: str) -> Column:
    """Return true if the string equals one of ``values``, ignoring case and trailing spaces."""
    return match_key(text).isin([value.lower() for value in values])


def normalize_code(text: ColumnOrName) -> Column:
    """Trim and uppercase a manually entered code, replacing null with an empty string."""
    return F.upper(F.trim(null_to_empty(text)))


def decode(code: ColumnOrName, labels: Mapping[str, str]) -> Column:
    """Map a code to its label, passing unmapped codes through unchanged."""
    key = match_key(code)
    return case_when(
        [(key == known_code.lower(), label) for known_code, label in labels.items()],
        col(code),
    )


def upper_initial(text: ColumnOrName) -> Column:
    """Return the first character in uppercase."""
    return F.upper(F.substring(text, 1, 1))


def capitalize_first(text: ColumnOrName) -> Column:
    """Uppercase the first character and lowercase the rest: ``van KRAL`` becomes ``Van kral``."""
    return F.concat(upper_initial(text), F.lower(F.substr(text, F.lit(2))))


def fill_null_strings(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Replace nulls with empty strings in all string columns except those in ``keep``."""
    return df.fillna(
        "",
        [name for name, dtype in df.dtypes if dtype == "string" and name not in keep],
    )


def stringify_ids_and_flags(df: DataFrame, column_names: str) -> DataFrame:
    """Cast the space-separated ID and flag columns to string, replacing null with ``'0'`` to match the API."""
    return df.withColumns(
        {
            name: F.expr(f"coalesce(cast(`{name}` AS string), '0')")
            for name in column_names.split()
        }
    )
