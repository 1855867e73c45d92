"""Lookups on the ``users`` table that are shared by several resources."""

from pyspark.sql import Column, DataFrame

from chartloom.functions.dates import text_date, us_day
from chartloom.functions.names import NAME_COLUMNS
from chartloom.functions.text import first_non_blank
from chartloom.operators.joins import KeyFilter, collect_keys, filter_to_referenced
from chartloom.sources.snapshot import Snapshot

# The only columns exposed for users other than the patient.
STAFF_COLUMNS = ("uid", *NAME_COLUMNS, "printname", "providercode", "status")


def filter_to_referenced_users(
    snapshot: Snapshot, keys: KeyFilter, *references: DataFrame
) -> Snapshot:
    """Filter the snapshot's users to the IDs in ``references``, or return it unchanged if ``keys`` is None."""
    return (
        snapshot
        if keys is None
        else snapshot.only(collect_keys(*references), users="uid")
    )


def staff(snapshot: Snapshot, *references: DataFrame) -> DataFrame:
    """Return names and codes of the users whose IDs appear in ``references``, such as doctors, authors or handlers."""
    return filter_to_referenced(
        snapshot["users"].select(*STAFF_COLUMNS), "uid", *references
    )


def birth_date() -> Column:
    """Return the user's date of birth formatted as MM/dd/yyyy."""
    return us_day(text_date("dob"))


def phone() -> Column:
    """Return the user's mobile number, falling back to their home number."""
    return first_non_blank("umobileno", "upphone")
