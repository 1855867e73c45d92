"""Declarative validation rules for the API's field catalogs: each field's JSON type and value constraints."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

US_DATE_FORMAT = "MM/dd/yyyy"
ISO_DATE_FORMAT = "yyyy-MM-dd"
TIME_FORMAT = "HH:mm:ss"
ISO_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Supported formats and the regex that the entire value must match. Dates must also be valid calendar dates.
FORMAT_PATTERNS = {
    US_DATE_FORMAT: "[0-9]{2}/[0-9]{2}/[0-9]{4}",
    ISO_DATE_FORMAT: "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    TIME_FORMAT: _TIME_PATTERN,
    ISO_TIMESTAMP_FORMAT: "[0-9]{4}-[0-9]{2}-[0-9]{2} " + _TIME_PATTERN,
    "digits": "[0-9]+",
    "set id": "[1-9][0-9]*",
    "two capitals": "[A-Z]{2}",
    "zip": "[0-9]{5}(-[0-9]{4})?",
    "phone": "[0-9]{3}-[0-9]{3}-[0-9]{4}",
}
DATE_FORMATS = (US_DATE_FORMAT, ISO_DATE_FORMAT, ISO_TIMESTAMP_FORMAT)


@dataclass(frozen=True)
class FieldRule:
    """Validation rule for one field. ``parent`` is the JSON path of the enclosing object; ``[]`` marks a list."""

    resource: str
    parent: str
    field: str
    jsontype: str = "string"
    format: str | None = None
    codes: Sequence[str] | None = None
    low: int | None = None
    high: int | None = None
    required: bool = False

    def __post_init__(self) -> None:
        if self.format is not None and self.format not in FORMAT_PATTERNS:
            raise ValueError(
                f"Unknown format {self.format!r} for {self.field}; known are {', '.join(FORMAT_PATTERNS)}."
            )

    @property
    def path(self) -> str:
        """The field's JSON path."""
        return f"{self.parent}.{self.field}"

    @property
    def accepted_types(self) -> tuple[str, ...]:
        """The allowed JSON types. Number fields also accept integers."""
        return ("number", "integer") if self.jsontype == "number" else (self.jsontype,)


def rules_from_json(json_text: str) -> list[FieldRule]:
    """Parse an external catalog from a JSON list of objects with the attributes of ``FieldRule``."""
    return [FieldRule(**entry) for entry in json.loads(json_text)]


# Required fields per (resource, parent path). Consumers need these to identify and locate a record.
_REQUIRED_FIELDS = {
    ("patient", "$"): "accountNo patientId firstName lastName birthDate",
    ("patient", "$.insurances[]"): "id ptInsId active",
    ("appointment", "$"): "encId encdata",
    ("appointment", "$.encdata"): "encounterId patientId date",
    ("coverage", "$.InsuranceDetail"): "id patientId insuranceId",
    ("location", "$"): "id name",
    ("practitioner", "$"): "id fullname",
    ("slot", "$.Encounter"): "doctorId start end",
    ("slot", "$.WorkHour"): "resourceId start end free",
}


def _build_rules(
    resource: str, parent: str, *field_groups: tuple[dict, str]
) -> list[FieldRule]:
    required_fields = _REQUIRED_FIELDS.get((resource, parent), "").split()
    fields = (
        (field, constraints)
        for constraints, names in field_groups
        for field in names.split()
    )
    return [
        FieldRule(
            resource, parent, field, required=field in required_fields, **constraints
        )
        for field, constraints in fields
    ]


def _one_of(*codes: str) -> dict:
    return {"codes": codes}


def _with_format(text_format: str) -> dict:
    return {"format": text_format}


_TEXT: dict = {}
_INTEGER = {"jsontype": "integer"}
_NUMBER = {"jsontype": "number"}
_FLAG_INTEGER = {"jsontype": "integer", "low": 0, "high": 1}
_FLAG_TEXT = _one_of("0", "1")
_YES_NO = _one_of("Y", "N")

_REMINDER_FIELDS = (
    (_with_format("digits"), "id uid"),
    (_TEXT, "language contacttype"),
    (_with_format(ISO_TIMESTAMP_FORMAT), "datemodified"),
    (_one_of("Morning", "Afternoon", "Evening"), "timetocall"),
    (
        _FLAG_TEXT,
        "appointments generalnotification healthmaintenance labs primeplus ptstatements rx",
    ),
)

PATIENT_RULES = [
    *_build_rules(
        "patient",
        "$",
        (_INTEGER, "accountNo patientId primaryServiceLocation relationToGuarantor"),
        (
            _TEXT,
            "address1 city email ethnicity firstName gender language lastName race",
        ),
        (_TEXT, "primaryCareProvider referringProvider renderingProvider"),
        (_with_format(US_DATE_FORMAT), "birthDate"),
        (_with_format(ISO_TIMESTAMP_FORMAT), "createdDate"),
        (_with_format("two capitals"), "country state"),
        (_with_format("phone"), "homePhone"),
        (_FLAG_TEXT, "deceased selfPay status"),
        (_FLAG_INTEGER, "needsTranslator"),
        (_YES_NO, "releaseOfInfo transgender"),
        (_one_of("U", "Y", "N"), "rxHistoryConsent"),
        ({**_INTEGER, "low": 0, "high": 99999}, "zip"),
        ({"jsontype": "array"}, "insurances"),
        ({"jsontype": "object"}, "preferences responsibleParty"),
    ),
    *_build_rules(
        "patient",
        "$.insurances[]",
        (
            _INTEGER,
            "id ptInsId seqNo copays feeScheduleId groupNumber subscriberNumber guarantorId guarantorRelation",
        ),
        (_TEXT, "insOrder name feeScheduleName guarantorName city state"),
        (_one_of("Primary", "Secondary", "Tertiary"), "insType"),
        (_one_of("A", "I"), "active"),
        (_with_format(ISO_DATE_FORMAT), "stDate endDate"),
        (_one_of("V", "U"), "eligibilityStatus"),
        (_one_of("$", "%"), "copayType"),
        (_FLAG_TEXT, "enableMultipleCoPay"),
        (_FLAG_INTEGER, "isGuarantorPatient"),
    ),
    *_build_rules(
        "patient", "$.preferences", ({"jsontype": "array"}, "contacttypeoptions")
    ),
    *_build_rules(
        "patient",
        "$.preferences.patient",
        (_with_format("digits"), "id optreasonid"),
        (_TEXT, "language lognotes employerphone"),
        (_FLAG_TEXT, "enableletters isptoptsout optout textenabled voiceenabled"),
    ),
    *_build_rules("patient", "$.preferences.textconfig", *_REMINDER_FIELDS),
    *_build_rules(
        "patient", "$.preferences.voiceconfig", *_REMINDER_FIELDS, (_TEXT, "prefcomm")
    ),
    *_build_rules(
        "patient",
        "$.preferences.user",
        (_with_format("digits"), "id"),
        (_with_format(US_DATE_FORMAT), "dob"),
        (
            _TEXT,
            "sex ufname ulname uname uemail umobileno upaddress upcity upphone zipcode",
        ),
        (_with_format("two capitals"), "upstate"),
        (_FLAG_TEXT, "webenabled"),
    ),
    *_build_rules(
        "patient",
        "$.responsibleParty",
        (_INTEGER, "guarantorId guarantorRelation"),
        (_TEXT, "guarantorName"),
        (_with_format("phone"), "guarantorPhone"),
        (_FLAG_INTEGER, "isGuarantorPatient"),
    ),
]

APPOINTMENT_RULES = [
    *_build_rules(
        "appointment",
        "$",
        (_with_format("digits"), "encId"),
        ({"jsontype": "object"}, "encdata"),
    ),
    *_build_rules(
        "appointment",
        "$.encdata",
        (
            _INTEGER,
            "encounterId ControlNo patientId practiceId doctorid ResourceId facilityId POS encType",
        ),
        (
            _TEXT,
            "facilityName facilityCode status visitType visitTypeDetails reason Dx name sex",
        ),
        (_TEXT, "cellphoneNo upPhone empPhone uemail generalNotes notes billing"),
        (_with_format(ISO_DATE_FORMAT), "date arrivedTime depTime waitTime"),
        (_with_format(TIME_FORMAT), "time endTime"),
        (_with_format(US_DATE_FORMAT), "dob"),
        (_FLAG_INTEGER, "selfPay ClaimReq"),
    ),
]

COVERAGE_RULES = _build_rules(
    "coverage",
    "$.InsuranceDetail",
    (
        _INTEGER,
        "id patientId insuranceId seqNo groupNo subscriberNo coPay guarantorId guarantorRelation",
    ),
    (_TEXT, "insType insuranceClass groupName paymentSource ptSigSource"),
    (_with_format(US_DATE_FORMAT), "startDate endDate"),
    (_one_of("$", "%"), "copayType"),
    (_YES_NO, "assignBenefits"),
    (_one_of("V", "U", "I"), "encEligibilityStatus"),
    (_FLAG_INTEGER, "isGuarantorPatient"),
)

LOCATION_RULES = _build_rules(
    "location",
    "$",
    (_INTEGER, "id pos"),
    (_TEXT, "name address city"),
    (_with_format("two capitals"), "state"),
    (_with_format("zip"), "zip"),
)

PRACTITIONER_RULES = _build_rules(
    "practitioner",
    "$",
    (_INTEGER, "id P2PNPI primarylocation"),
    (
        _TEXT,
        "fullname dbprintname userName providerCode Credentials Specialty sex languages timezone",
    ),
    ({**_INTEGER, "low": 1_000_000_000, "high": 9_999_999_999}, "NPI"),
    (_FLAG_INTEGER, "inactive status"),
)

_SLOT_COMMON_FIELDS = (
    (_with_format("set id"), "facilityId"),
    (_TEXT, "facilityName"),
    (_with_format(ISO_TIMESTAMP_FORMAT), "start end"),
)

SLOT_RULES = [
    *_build_rules(
        "slot",
        "$.Encounter",
        *_SLOT_COMMON_FIELDS,
        (_with_format("digits"), "id patId doctorId resources POS deptId"),
        (
            _TEXT,
            "encounterId patName doctorName visitId visitTypeId reason status pStatus",
        ),
        (_TEXT, "email cellphoneNo upPhone generalNotes encType"),
        (_NUMBER, "totalVisit"),
        (_with_format(US_DATE_FORMAT), "dob"),
        (_YES_NO, "newPt"),
    ),
    *_build_rules(
        "slot",
        "$.WorkHour",
        *_SLOT_COMMON_FIELDS,
        (_with_format("digits"), "resourceId"),
        (_NUMBER, "POS size userId"),
        ({"jsontype": "boolean"}, "free"),
        ({**_NUMBER, "low": 0, "high": 6}, "nWeekDay"),
        (_TEXT, "background"),
    ),
]

ALL_RULES = (
    *PATIENT_RULES,
    *APPOINTMENT_RULES,
    *COVERAGE_RULES,
    *LOCATION_RULES,
    *PRACTITIONER_RULES,
    *SLOT_RULES,
)

# Fields where drift in the API responses would break downstream consumers first.
_MONITORED_PATHS = {
    "patient": ("$", "birthDate selfPay needsTranslator zip"),
    "coverage": (
        "$.InsuranceDetail",
        "startDate assignBenefits encEligibilityStatus copayType coPay",
    ),
    "appointment": ("$.encdata", "date arrivedTime time ClaimReq"),
}
MONITORED_RULES = tuple(
    rule
    for resource, (parent, fields) in _MONITORED_PATHS.items()
    for rule in ALL_RULES
    if (rule.resource, rule.parent) == (resource, parent)
    and rule.field in fields.split()
)
