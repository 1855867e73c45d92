"""Registry of the resources in a full export, ordered from most to least expensive."""

from collections.abc import Iterable
from chartloom.extracts.histories import (
    FAMILY_HISTORY,
    GYN_HISTORY,
    HOSPITAL_HISTORY,
    OB_HISTORY,
    SOCIAL_HISTORY,
    SURGICAL_HISTORY,
)
from chartloom.extracts.patients import PATIENTS
from chartloom.extracts.resource import Resource
from chartloom.extracts.slots import SLOTS
from chartloom.functions.columns import project
from chartloom.operators.joins import filter_to_referenced
from chartloom.sources.snapshot import Snapshot

RESOURCES = {
    resource.name: resource
    for resource in (
        SLOTS,
        PATIENTS,
        SOCIAL_HISTORY,
        FAMILY_HISTORY,
        GYN_HISTORY,
        OB_HISTORY,
        SURGICAL_HISTORY,
        HOSPITAL_HISTORY,
    )
}

# Resources that use encounters only as a lookup table, mapped to (referencing source, encounter columns read).
_ENCOUNTER_LOOKUPS = {
    "social_history_extract": ("social", "patientid encdate deleteflag"),
    "family_history_extract": ("familydata", "patientid encdate"),
    "gyn_history_extract": ("gynhistory", "patientid encdate"),
    "ob_history_extract": ("obhistory", "patientid encdate"),
    "surgical_history_extract": ("surgicalhistory", "patientid encdate"),
    "hospital_history_extract": ("hospitalization", "patientid encdate"),
}


def get_resources(names: Iterable[str]) -> list[Resource]:
    """Return the resources with the given names, ignoring duplicates."""
    names = list(dict.fromkeys(names))
    if unknown := [str(name) for name in names if name not in RESOURCES]:
        raise ValueError(
            f"Unknown resources: {', '.join(unknown)}. Known are {', '.join(sorted(RESOURCES))}."
        )
    return [RESOURCES[name] for name in names]


def prune_snapshot(resource: Resource, snapshot: Snapshot) -> Snapshot:
    """Drop the encounters that ``resource`` never reads, to avoid shuffling the whole table."""
    if resource.name not in _ENCOUNTER_LOOKUPS:
        return snapshot
    source, columns = _ENCOUNTER_LOOKUPS[resource.name]
    encounters = project(snapshot["enc"], "encounterid", columns)
    return snapshot.narrowed(
        enc=filter_to_referenced(
            encounters, "encounterid", snapshot[source].select("encounterid")
        )
    )
