"""Format display names from a ``users`` row. Each screen in the source system uses its own format.

In the formats below, L, F, M and S are last name, first name, middle initial and suffix; a bracketed part
is included only if its value is not blank.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.functions.text import (
    capitalize_first,
    first_non_blank,
    has_text,
    null_to_empty,
    piece,
)

NAME_COLUMNS = ("ulname", "ufname", "uminitial", "suffix")


def strict_name(separator: str = ", ", before_middle: str | None = None) -> Column:
    """Format as ``L, F``, appending ``[M]`` if its separator ``before_middle`` is set. Null if L or F is null."""
    middle = [] if before_middle is None else [piece(before_middle, "uminitial")]
    return F.concat("ulname", F.lit(separator), "ufname", *middle)


def lenient_name(separator: str = ", ") -> Column:
    """Format as ``L, F``, treating null parts as empty strings."""
    return F.concat(null_to_empty("ulname"), F.lit(separator), null_to_empty("ufname"))


def appointment_name() -> Column:
    """Format as ``L[ S], F, M``, always including both commas."""
    surname = F.concat(null_to_empty("ulname"), piece(" ", "suffix"))
    return F.concat_ws(
        ", ", surname, null_to_empty("ufname"), null_to_empty("uminitial")
    )


def format_name_with_suffix() -> Column:
    """Format as ``L[ S], F[, M]``, treating null parts as empty strings."""
    return F.concat(
        null_to_empty("ulname"),
        piece(" ", "suffix"),
        F.lit(", "),
        null_to_empty("ufname"),
        piece(", ", "uminitial"),
    )


def schedule_name() -> Column:
    """Format as ``L[ S], F[, M]``, trimming each part."""
    last, first, middle, suffix = (F.trim(null_to_empty(part)) for part in NAME_COLUMNS)
    return F.concat(last, piece(" ", suffix), F.lit(", "), first, piece(", ", middle))


def directory_name() -> Column:
    """Format as ``L,F[ M]``, trimming each part. Falls back to L if F is null, and to ``printname`` if L is null."""
    given_names = F.concat(
        F.lit(","), F.trim("ufname"), piece(" ", F.trim("uminitial"))
    )
    return F.coalesce(
        F.concat(F.trim("ulname"), null_to_empty(given_names)), "printname"
    )


def credentialed_name() -> Column:
    """Format as ``L[ credentials], F[, M]`` with L capitalized. Credentials fall back to S. Null if L is null."""
    credentials = piece(" ", first_non_blank("degreecredentials", "suffix"))
    return F.concat(
        capitalize_first("ulname"),
        credentials,
        F.lit(", "),
        null_to_empty("ufname"),
        piece(", ", "uminitial"),
    )


def prescriber_name() -> Column:
    """Format as ``L[, F][ M]``, truncating M to one character and trimming the result."""
    middle = F.when(has_text("uminitial"), F.substring("uminitial", 1, 1))
    return F.trim(
        F.concat_ws(
            " ", F.concat(null_to_empty("ulname"), piece(", ", "ufname")), middle
        )
    )


def preparer_name() -> Column:
    """Format as ``L[,F]``, trimming the result."""
    return F.trim(F.concat(null_to_empty("ulname"), piece(",", "ufname")))
