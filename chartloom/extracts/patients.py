"""The patient extract and its three standalone components: providers, insurance policies and preferences."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.defaults import AS_OF
from chartloom.extracts.people import birth_date, filter_to_referenced_users
from chartloom.extracts.resource import Resource
from chartloom.extracts.shapes import Document, PagedDocument
from chartloom.functions.columns import project
from chartloom.functions.dates import date_literal, iso_moment, text_date
from chartloom.functions.json_values import json_object
from chartloom.functions.names import credentialed_name, strict_name
from chartloom.functions.numbers import null_to_zero, text_number, to_whole_amount
from chartloom.functions.records import (
    first_nonzero_id,
    is_patient,
    is_nonzero_id,
    filter_not_deleted_strict,
)
from chartloom.functions.text import as_text, decode, fill_null_strings, null_to_empty
from chartloom.operators.joins import (
    KeyFilter,
    collect_keys,
    lookup,
    lookup_required,
    lookup_summary,
    filter_to_referenced,
    filter_by_keys,
)
from chartloom.operators.nesting import ENTRIES_PER_PAGE, nest, page_number
from chartloom.operators.picks import first_per_key
from chartloom.operators.sequencing import with_ordinal
from chartloom.operators.sizing import broadcast_if_small
from chartloom.sources.snapshot import Snapshot, SnapshotOrFolder, open_snapshot

# The API's label for each stored ethnicity code.
ETHNICITY_LABELS = {
    "ASKU": "Declined to Specify",
    "H": "Hispanic or Latino",
    "NH": "Not Hispanic or Latino",
    "UNK": "Unknown",
}

# JSON field names used by the API.
_PATIENT_FIELDS = """
    accountNo address1 birthDate city country createdDate deceased email ethnicity firstName gender homePhone
    insurances language lastName needsTranslator patientId preferences primaryCareProvider primaryServiceLocation
    race referringProvider relationToGuarantor releaseOfInfo renderingProvider responsibleParty rxHistoryConsent
    selfPay state status transgender zip"""
_POLICY_FIELDS = """
    active city copayType copays eligibilityStatus enableMultipleCoPay endDate feeScheduleId feeScheduleName
    groupNumber guarantorId guarantorName guarantorRelation id insOrder insType isGuarantorPatient name ptInsId
    seqNo stDate state subscriberNumber"""
_PROVIDER_FIELDS = "patientId primaryCareProvider referringProvider renderingProvider"

PROVIDER_ROLES = {
    "primarycareprovider": "attendingdoctorid",
    "referringprovider": "refprid",
    "renderingprovider": "rendprid",
}
_POLICY_ORDER = ("seqno", "ptinsid")


def _get_patient_users(snapshot: Snapshot, patient: KeyFilter) -> DataFrame:
    return filter_by_keys(snapshot["users"].filter(is_patient()), "uid", patient)


def street_address() -> Column:
    """Return the user account's address, falling back to the one on the patient record."""
    return F.coalesce("upaddress", "straddress")


def service_location() -> Column:
    """Return the patient record's facility, falling back to the one on the user account, then to 0."""
    return null_to_zero(first_nonzero_id("pmcid", "primaryservicelocation"))


def latest_reminder_settings(settings: str) -> Column:
    """Return the current entry in an array of reminder settings: the first one with the highest ID."""
    max_id = F.array_max(F.col(settings)["id"])
    return F.get(
        F.filter(
            settings, lambda entry: entry.isNotNull() & entry["id"].eqNullSafe(max_id)
        ),
        0,
    )


def with_providers(
    people: DataFrame, snapshot: Snapshot, print_name: Column, fallback_name: Column
) -> DataFrame:
    """Add the three provider names from one lookup table, preferring a print name over a match on ``updid``."""
    users = snapshot["users"]
    has_print_name = F.isnotnull("printname")
    print_names = project(
        users.filter(has_print_name),
        "uid",
        provider="uid",
        built=F.lit(False),
        name=print_name,
    )
    fallback_names = project(
        users, "uid", provider="updid", built=F.lit(True), name=fallback_name
    )
    names = first_per_key(
        print_names.union(fallback_names).filter(is_nonzero_id("provider")),
        ["provider"],
        ["built", "uid"],
        ["name"],
    )
    provider_lookup = filter_to_referenced(
        names, "provider", people.select(*PROVIDER_ROLES.values())
    )
    for role, foreign_key in PROVIDER_ROLES.items():
        people = lookup_summary(
            people, provider_lookup, foreign_key, "provider", **{role: "name"}
        )
    return people


def _with_provider_names(
    people: DataFrame, snapshot: Snapshot, patient: KeyFilter
) -> DataFrame:
    if patient is not None:
        provider_ids = collect_keys(
            project(
                people,
                **{
                    role: first_nonzero_id(column)
                    for role, column in PROVIDER_ROLES.items()
                },
            )
        )
        uid_matches, updid_matches = (
            filter_by_keys(snapshot["users"], column, provider_ids)
            for column in ("uid", "updid")
        )
        snapshot = snapshot.narrowed(users=uid_matches.union(updid_matches))
    enriched = with_providers(people, snapshot, F.col("printname"), credentialed_name())
    return enriched.fillna("", ["referringprovider", "renderingprovider"])


def _with_reminder_settings(people: DataFrame) -> DataFrame:
    """Replace both reminder settings arrays with their current entry, with all fields as strings to match the API."""

    def format_settings(settings: str, string_fields: str) -> Column:
        numeric_fields = "id appointments labs rx generalnotification healthmaintenance primeplus ptstatements"
        entry = json_object(
            **{name: as_text(f"{settings}.{name}") for name in numeric_fields.split()},
            **{
                name: null_to_empty(f"{settings}.{name}")
                for name in string_fields.split()
            },
            datemodified=iso_moment(f"{settings}.datemodified"),
            uid=as_text("uid"),
        )
        return F.when(F.isnotnull(settings), entry)

    string_fields_by_column = {
        "textconfig": "contacttype timetocall language",
        "voiceconfig": "contacttype timetocall language prefcomm",
    }
    latest = people.withColumns(
        {
            settings: latest_reminder_settings(settings)
            for settings in string_fields_by_column
        }
    )
    return latest.withColumns(
        {
            settings: format_settings(settings, names)
            for settings, names in string_fields_by_column.items()
        }
    )


def _get_policies(snapshot: Snapshot, patient: KeyFilter, as_of: date) -> DataFrame:
    """Return policies that pass the strict soft-delete filter and match a carrier, with carrier and guarantor details."""
    carriers = lookup(
        snapshot["insurance"],
        snapshot["slidingscalesetup"],
        "feeschedid",
        "id",
        schedule="name",
    )
    patient_policies = filter_not_deleted_strict(
        filter_by_keys(snapshot["insurancedetail"], "pid", patient)
    )
    guarantors = filter_to_referenced_users(
        snapshot, patient, patient_policies.select("grid")
    )["users"]
    policies = lookup_required(
        lookup(
            patient_policies, guarantors, "grid", "uid", guarantorname=strict_name()
        ),
        broadcast_if_small(carriers),
        "insid",
        "id",
        "name city state",
        feescheduleid="feeschedid",
        feeschedulename="schedule",
    )
    projected = project(
        policies,
        "seqno enddate copaytype instype name city state feescheduleid feeschedulename guarantorname",
        patientid="pid",
        ptinsid="id",
        id="insid",
        stdate="startdate",
        guarantorid="grid",
        guarantorrelation="grrel",
        isguarantorpatient="isgrpt",
        active=F.when(text_date("enddate") < date_literal(as_of), "I").otherwise("A"),
        copays=to_whole_amount("copays"),
        eligibilitystatus=F.rtrim("enceligibilitystatus"),
        insorder=as_text(first_nonzero_id("insorder")),
        enablemultiplecopay=F.when(F.col("multiplecopay") == 1, "1"),
        groupnumber=text_number("groupno", blank=0),
        subscribernumber=text_number("subscriberno", blank=0),
    )
    return fill_null_strings(projected, keep=("name", "instype"))


def provider_names(snapshot: Snapshot, patient: KeyFilter = None) -> DataFrame:
    """Return each patient's primary, referring and rendering provider names."""
    people = _with_provider_names(
        _get_patient_users(snapshot, patient), snapshot, patient
    )
    return project(people, *PROVIDER_ROLES, patientid="uid")


def insurances(
    snapshot: Snapshot, patient: KeyFilter = None, as_of: date = AS_OF
) -> DataFrame:
    """Return each patient's policies in billing order. A policy is inactive if its end date is before ``as_of``."""
    policies = lookup_required(
        _get_policies(snapshot, patient, as_of),
        _get_patient_users(snapshot, patient),
        "patientid",
        "uid",
    )
    return with_ordinal(policies, ["patientid"], _POLICY_ORDER)


def preferences(snapshot: Snapshot, patient: KeyFilter = None) -> DataFrame:
    """Return each patient's contact flags and current reminder settings. Missing settings yield a null struct."""
    return project(
        _with_reminder_settings(_get_patient_users(snapshot, patient)),
        "textconfig voiceconfig",
        patientid="uid",
        **{flag: as_text(flag) for flag in ("textenabled", "voiceenabled", "optout")},
    )


def _preferences_object() -> Column:
    flags = "enableletters isptoptsout optout optreasonid textenabled voiceenabled"
    account_fields = "sex uemail ufname ulname umobileno uname upaddress upcity upphone upstate zipcode"
    return json_object(
        "contacttypeoptions patient textconfig user voiceconfig",
        contacttypeoptions=F.array().cast("array<string>"),
        patient=json_object(
            id=as_text("uid"),
            language="lang",
            employerphone=null_to_empty("employerphone"),
            lognotes=null_to_empty("lognotes"),
            **{flag: as_text(flag) for flag in flags.split()},
        ),
        user=json_object(
            id=as_text("uid"),
            dob=birth_date(),
            webenabled=as_text("webenabled"),
            **{name: null_to_empty(name) for name in account_fields.split()},
        ),
    )


def _paginate_policies(
    users: DataFrame, policies: DataFrame, page_size: int
) -> DataFrame:
    """Return ``(patientid, page, insurances)`` rows, with an empty page for each user who has no policy.

    The empty pages allow an inner join to the patients, in which Spark can split skewed partitions on the pages side.
    """
    paged_policies = with_ordinal(policies, ["patientid"], _POLICY_ORDER).withColumn(
        "page", page_number(page_size)
    )
    pages = nest(
        paged_policies,
        ["patientid", "page"],
        ["ordinal"],
        json_object(_POLICY_FIELDS),
        "insurances",
    )
    uninsured = project(users, patientid="uid").join(
        policies.select("patientid").distinct(), "patientid", "left_anti"
    )
    return pages.unionByName(
        uninsured.withColumn("page", F.lit(1)), allowMissingColumns=True
    )


def patients(
    snapshot: Snapshot,
    patient: KeyFilter = None,
    as_of: date = AS_OF,
    page_size: int = ENTRIES_PER_PAGE,
) -> DataFrame:
    """Build the full patient record: demographics, providers, policies, preferences and the responsible party.

    Rows are keyed by ``patientid`` and the 1-based ``page``. Each page holds at most ``page_size`` policies.
    """
    users = _get_patient_users(snapshot, patient)
    pages = _paginate_policies(
        users, _get_policies(snapshot, patient, as_of), page_size
    )
    guarantors = filter_to_referenced_users(snapshot, patient, users.select("grid"))[
        "users"
    ]
    people = (
        users.transform(_with_reminder_settings)
        .transform(_with_provider_names, snapshot, patient)
        .transform(
            lookup,
            guarantors,
            "grid",
            "uid",
            guarantorname=strict_name(),
            guarantorphone="upphone",
        )
        .transform(lookup_required, pages, "uid", "patientid", "page insurances")
    )
    records = project(
        people,
        "city state race transgender insurances",
        *PROVIDER_ROLES,
        patientid="uid",
        accountno="uid",
        page="page",
        firstname="ufname",
        lastname="ulname",
        gender="sex",
        birthdate=birth_date(),
        ethnicity=decode("ethnicity", ETHNICITY_LABELS),
        language="lang",
        needstranslator=null_to_zero("btranslator"),
        address1=street_address(),
        zip=text_number("zip", blank=0),
        country="countrycode",
        email="uemail",
        homephone="upphone",
        createddate=iso_moment("regdate"),
        status=as_text("ptstatus", "0"),
        deceased=as_text("deceased"),
        selfpay=as_text("selfpay"),
        primaryservicelocation=service_location(),
        releaseofinfo="relinfo",
        rxhistoryconsent="rxconsent",
        relationtoguarantor="grrel",
        responsibleparty=json_object(
            guarantorId="grid",
            guarantorName=null_to_empty("guarantorname"),
            guarantorPhone=null_to_empty("guarantorphone"),
            guarantorRelation="grrel",
            isGuarantorPatient="isgrpt",
        ),
        preferences=_preferences_object(),
    )
    return records.fillna(
        "",
        [
            "firstname",
            "lastname",
            "gender",
            "transgender",
            "country",
            "email",
            "homephone",
        ],
    )


PROVIDER_NAMES = Resource(
    name="patient_provider_names",
    build=provider_names,
    columns="patientid bigint, primarycareprovider string, referringprovider string, renderingprovider string",
    documents=Document("patientid", lambda: json_object(_PROVIDER_FIELDS)),
)

INSURANCES = Resource(
    name="patient_insurances",
    build=insurances,
    columns="""
        patientid bigint, ordinal int, ptinsid bigint, name string, feescheduleid bigint, feeschedulename string,
        seqno int, active string, enddate string, copays int, eligibilitystatus string, insorder string,
        enablemultiplecopay string, subscribernumber bigint, guarantorname string""",
    documents=Document("ptinsid", lambda: json_object(_POLICY_FIELDS)),
)

_REMINDER_SETTINGS_SCHEMA = """struct<
    id:string, appointments:string, labs:string, rx:string, contacttype:string, timetocall:string,
    datemodified:string>"""

PREFERENCES = Resource(
    name="patient_preferences",
    build=preferences,
    columns=f"""
        patientid bigint, textenabled string, voiceenabled string, optout string,
        textconfig {_REMINDER_SETTINGS_SCHEMA}, voiceconfig {_REMINDER_SETTINGS_SCHEMA}""",
    documents=Document(
        "patientid",
        lambda: json_object(
            "patientId textenabled voiceenabled optout textconfig voiceconfig"
        ),
    ),
)

PATIENTS = Resource(
    name="patient_extract",
    build=patients,
    columns="""
        patientid bigint, firstname string, lastname string, gender string, birthdate string, ethnicity string,
        language string, needstranslator int, address1 string, city string, state string, zip bigint, email string,
        homephone string, createddate string, status string, deceased string, selfpay string,
        primaryservicelocation bigint, primarycareprovider string, referringprovider string,
        renderingprovider string, relationtoguarantor int,
        responsibleparty struct<guarantorid:bigint, guarantorname:string, guarantorphone:string>""",
    documents=PagedDocument(
        "patientid", lambda: json_object(_PATIENT_FIELDS), "$.insurances"
    ),
    extract_rows="page = 1",
)


def patient_provider_names(
    spark: SparkSession, source: SnapshotOrFolder, **options
) -> DataFrame:
    """Return each patient's primary, referring and rendering provider names."""
    return PROVIDER_NAMES.extract(open_snapshot(spark, source), **options)


def patient_insurances(
    spark: SparkSession, source: SnapshotOrFolder, **options
) -> DataFrame:
    """Return each patient's policies in billing order, with carrier, fee schedule, guarantor and status."""
    return INSURANCES.extract(open_snapshot(spark, source), **options)


def patient_preferences(
    spark: SparkSession, source: SnapshotOrFolder, **options
) -> DataFrame:
    """Return each patient's contact flags and current text and voice reminder settings."""
    return PREFERENCES.extract(open_snapshot(spark, source), **options)


def patient_extract(
    spark: SparkSession,
    source: SnapshotOrFolder,
    output: str | None = None,
    documents: bool = True,
    **options,
) -> DataFrame:
    """Export each patient's full record as a nested table row and as the API's patient document."""
    return PATIENTS.deliver(spark, source, output, documents, **options)
