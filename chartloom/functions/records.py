"""Row conventions shared by all tables: soft deletes, unset IDs, display order and encounter statuses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.columns import ColumnOrName, col
from chartloom.functions.text import matches, null_to_empty

# Sort key for rows with a null display index: near the end, but before index 10000.
DEFAULT_DISPLAY_ORDER = 9999

# Encounter status codes and the visit type for telephone encounters.
CANCELLED_PREFIX = "CANC"
CHECKED_OUT_STATUS = "CHK"
NO_SHOW_STATUS = "N/S"
TELEPHONE_VISIT_TYPE = "TEL"


def is_not_deleted() -> Column:
    """Return true unless the row is soft-deleted. Compares the raw column to allow predicate pushdown."""
    return F.expr("deleteflag IS NULL OR deleteflag = 0")


def filter_not_deleted(df: DataFrame) -> DataFrame:
    """Filter out soft-deleted rows, keeping those with a null flag."""
    return df.filter(is_not_deleted())


def filter_not_deleted_strict(df: DataFrame) -> DataFrame:
    """Filter out soft-deleted rows and those with a null flag."""
    return df.filter("deleteflag = 0")


def is_nonzero_id(id_col: ColumnOrName) -> Column:
    """Return true if the ID is not 0, the sentinel for "none". Null input returns null."""
    return col(id_col) != 0


def first_nonzero_id(*id_cols: ColumnOrName) -> Column:
    """Return the first ID that is neither null nor 0, or null if there is none."""
    return F.coalesce(
        *[F.when(is_nonzero_id(id_col), col(id_col)) for id_col in id_cols]
    )


def display_order() -> Column:
    """Return the sort key that orders rows in the UI."""
    return F.coalesce("displayindex", F.lit(DEFAULT_DISPLAY_ORDER))


def is_patient() -> Column:
    """Return true if a ``users`` row is a patient."""
    return F.expr("usertype = 'patient'")


def is_cancelled(prefix: str = CANCELLED_PREFIX) -> Column:
    """Return true if the encounter's status starts with ``prefix``, ignoring case."""
    return F.lower("status").startswith(prefix.lower())


def is_booking(cancelled_prefix: str = CANCELLED_PREFIX) -> Column:
    """Return true if the encounter is an active booking: neither soft-deleted nor cancelled."""
    return F.expr("deleteflag = 0") & ~is_cancelled(cancelled_prefix)


def is_completed_visit() -> Column:
    """Return true for a completed (checked-out) visit."""
    return matches("status", CHECKED_OUT_STATUS)


def is_no_show() -> Column:
    """Return true for a no-show."""
    return matches("status", NO_SHOW_STATUS)


def is_telephone_encounter() -> Column:
    """Return true for a telephone encounter. The result is never null."""
    return matches(F.trim(null_to_empty("visittype")), TELEPHONE_VISIT_TYPE)
