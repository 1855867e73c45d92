"""Declared table schemas for a health-record snapshot.

Four tables are *stacked*: they union the rows of several sources, with ``src`` as the discriminator column.
*Optional* columns populate API fields that not every installation exports; when absent, they are read as null.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_LONG = LongType()
_INT = IntegerType()
_TEXT = StringType()
_DATE, _TIME = DateType(), TimestampNTZType()
_INTEGER_WIDTHS = {ByteType(): 1, ShortType(): 2, _INT: 4, _LONG: 8}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has an incompatible type."""


def _build_schema(*groups: tuple[DataType, str]) -> StructType:
    return StructType(
        [StructField(name, dtype) for dtype, names in groups for name in names.split()]
    )


def _merged(required: DataType, optional: DataType) -> DataType:
    if isinstance(required, ArrayType):
        return ArrayType(_merged(required.elementType, optional.elementType))
    dtypes = {column.name: column.dataType for column in required}
    for column in optional:
        dtypes[column.name] = (
            _merged(dtypes[column.name], column.dataType)
            if column.name in dtypes
            else column.dataType
        )
    return StructType([StructField(name, dtype) for name, dtype in dtypes.items()])


@dataclass(frozen=True)
class SourceSpec:
    """Specification of a stacked table's source: the columns it populates and its parent key column (``owner``)."""

    columns: str
    owner: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """Specification of a snapshot table. ``owner`` is the parent key column, unless a source overrides it."""

    required: StructType
    optional: StructType = field(default_factory=StructType)
    owner: str | None = None
    sources: Mapping[str, SourceSpec] = field(default_factory=dict)
    shared: str = ""

    @property
    def schema(self) -> StructType:
        """The merged schema of required and optional columns."""
        return _merged(self.required, self.optional)

    def columns_of(self, source: str) -> list[str]:
        """Return the table's shared columns followed by the source-specific ones."""
        return f"{self.shared} {self.sources[source].columns}".split()


_REMINDER = _build_schema(
    (_LONG, "id"),
    (_INT, "appointments labs rx"),
    (_TEXT, "contacttype timetocall"),
    (_TIME, "datemodified"),
)
_REMINDER_OPTIONAL = _build_schema(
    (_INT, "generalnotification healthmaintenance primeplus ptstatements"),
    (_TEXT, "language prefcomm"),
)

TABLES: Mapping[str, TableSpec] = {
    "enc": TableSpec(
        required=_build_schema(
            (
                _LONG,
                "encounterid patientid doctorid resourceid facilityid claiminsid enctype",
            ),
            (_INT, "pos claimreq enclock newpt notesstatus deleteflag"),
            (
                _TEXT,
                "status visittype reason notes generalnotes claimnote roomno timetext",
            ),
            (
                _TIME,
                "encdate starttime endtime waittime arrivedtime timein timeout deptime utctimein utctimeout",
            ),
        ),
        optional=_build_schema(
            (_LONG, "practiceid deptid"),
            (_INT, "readytobill"),
            (_TEXT, "dx stsafterarr stsafterchkin"),
            (_TIME, "utcarrtime utcdeptime"),
        ),
        owner="patientid",
    ),
    "users": TableSpec(
        required=_build_schema(
            (
                _LONG,
                "uid updid primaryservicelocation grid attendingdoctorid refprid rendprid pmcid deffeeschid",
            ),
            (
                _INT,
                "status webenabled deleteflag grrel isgrpt selfpay textenabled voiceenabled optout deceased",
            ),
            (_INT, "btranslator ptstatus inactive providerstatus"),
            (
                _TEXT,
                "usertype ulname ufname uminitial suffix degreecredentials uname dob sex lang umobileno upphone",
            ),
            (
                _TEXT,
                "uemail upaddress controlno insname pharmacyname straddress city state zip ethnicity",
            ),
            (_TEXT, "printname providercode npi speciality"),
            (_TIME, "regdate"),
            (ArrayType(_REMINDER), "textconfig voiceconfig"),
        ),
        optional=_build_schema(
            (_LONG, "optreasonid regp2pnpi"),
            (_INT, "enableletters isptoptsout registryenabled"),
            (
                _TEXT,
                "preferredname transgender upcity upstate zipcode countrycode eligibilitystatus employerphone",
            ),
            (_TEXT, "vfc race lognotes relinfo rxconsent"),
            (ArrayType(_REMINDER_OPTIONAL), "textconfig voiceconfig"),
        ),
    ),
    "insurancedetail": TableSpec(
        required=_build_schema(
            (_LONG, "id pid insid grid"),
            (_INT, "seqno insorder grrel isgrpt multiplecopay deleteflag"),
            (
                _TEXT,
                "startdate enddate copays copaytype enceligibilitystatus groupno groupname subscriberno",
            ),
            (_TEXT, "instype insuranceclass assignbenefits paymentsource ptsigsource"),
        ),
        owner="pid",
    ),
    "schedule_rules": TableSpec(
        required=_build_schema(
            (_LONG, "setid userid facilityid"),
            (_DATE, "startdate enddate"),
            (_INT, "weekday totalvisits deleteflag"),
            (_TEXT, "visittypeid"),
            (_TIME, "starttime endtime"),
        ),
        owner="userid",
    ),
    "labdata": TableSpec(
        required=_build_schema(
            (
                _LONG,
                "reportid encounterid itemid ordphyid assignedtoid tolabid prevencounterid",
            ),
            (_INT, "status received priority cancelled deleteflag"),
            (_TEXT, "reason notes labresult bodysitecode"),
            (_TIME, "transdate colldate colltime resultdate"),
        ),
        optional=_build_schema(
            (_LONG, "fromlabid ordencounterid exceptionreasonid"),
            (
                _INT,
                "type futureflag fasting actualfasting approvalstatus billable publishtoportal",
            ),
            (
                _TEXT,
                "intnotes collunits collsource colldescription collvolume orderinstructions clinicalinfo",
            ),
            (
                _TEXT,
                "ordphyname interfacestatus aqrejectionreason exceptionreasoncomment",
            ),
            (_TIME, "futureorderdate"),
        ),
        owner="encounterid",
    ),
    "oldrxmain": TableSpec(
        required=_build_schema(
            (
                _LONG,
                "oldrxid encounterid itemid assessid preparedbyid documenteduserid pharmacyid",
            ),
            (_INT, "patientsflag doctorsflag refill"),
            (_TEXT, "rxorderno medicinename ndc_code rxnotes preparedby"),
            (_TIME, "startdate stopdate"),
        ),
        optional=_build_schema(
            (_LONG, "rxsourceid"),
            (_INT, "daw"),
            (
                _TEXT,
                "fillstatus rxkop rxdrugsource disconorstopnotes rxsource additionalinstructions",
            ),
            (_TIME, "lasttaken"),
        ),
        owner="encounterid",
    ),
    "assessment_rx_history": TableSpec(
        required=_build_schema(
            (_LONG, "id oldrxid asmtid encounterid rxitemid doctorid rxformulationid"),
            (_INT, "deleteflag"),
            (
                _TEXT,
                "rxstrengthvalue rxtakevalue rxroutevalue rxfrequencyvalue rxdurationvalue rxdispensevalue",
            ),
            (_TEXT, "rxrefillsvalue rxformulationvalue"),
            (_TIME, "lasthistorydate encdate"),
        ),
        optional=_build_schema(
            (
                _LONG,
                "rxstrengthid rxtakeid rxrouteid rxfrequencyid rxdurationid rxdispenseid rxrefillsid",
            )
        ),
        owner="oldrxid",
    ),
    "order_details": TableSpec(
        required=_build_schema(
            (_TEXT, "src propvalue flag"),
            (_LONG, "reportid oldrxid encounterid propid"),
            (_INT, "deleteflag"),
        ),
        optional=_build_schema((_TEXT, "icdgroup"), (_INT, "favouritehistoryitem")),
        owner="reportid",
        shared="propid propvalue deleteflag",
        sources={
            "labdatadetail": SourceSpec("reportid flag"),
            "labdatadetailrefrange": SourceSpec("reportid"),
            "assessment_lab_history": SourceSpec(
                "reportid encounterid icdgroup favouritehistoryitem"
            ),
            "oldrxdetail": SourceSpec("oldrxid", owner="oldrxid"),
        },
    ),
    "chart_entries": TableSpec(
        required=_build_schema(
            (_TEXT, "src name notes code status age datetext"),
            (_LONG, "id patientid encounterid itemid userid allergytype criticality"),
            (_INT, "propid displayindex hxflag denyflag inactiveflag deleteflag"),
            (_TIME, "givendate"),
        ),
        optional=_build_schema(
            (_LONG, "smdamconceptid"),
            (_INT, "newlyadded"),
            (_TEXT, "ndc_code addeddate logdate resolvedon specify risk"),
        ),
        owner="encounterid",
        shared="deleteflag",
        sources={
            "allergies": SourceSpec(
                "patientid itemid name notes code status datetext allergytype criticality displayindex"
                " smdamconceptid ndc_code",
                owner="patientid",
            ),
            "immunizations": SourceSpec(
                "id patientid itemid userid name code status givendate",
                owner="patientid",
            ),
            "problemlist": SourceSpec(
                "id patientid encounterid itemid userid name notes code status datetext displayindex inactiveflag"
                " newlyadded addeddate logdate resolvedon specify risk",
                owner="patientid",
            ),
            "diagnosis": SourceSpec("encounterid id itemid displayindex"),
            "social": SourceSpec("encounterid itemid propid notes displayindex"),
            "familydata": SourceSpec("encounterid name status age"),
            "family": SourceSpec("encounterid name itemid"),
            "gynhistory": SourceSpec("encounterid itemid notes hxflag denyflag"),
            "obhistory": SourceSpec("encounterid itemid notes"),
            "surgicalhistory": SourceSpec("encounterid name datetext"),
            "hospitalization": SourceSpec("encounterid name datetext displayindex"),
        },
    ),
    "workflow_records": TableSpec(
        required=_build_schema(
            (
                _LONG,
                "id encounterid patientid userid reviewerid itemid pmcid reffrom refto insid fromfacility",
            ),
            (_LONG, "tofacility speciality doc_type"),
            (
                _INT,
                "priority readstatus transtype visitsallowed visitsused review reftype deleteflag",
            ),
            (
                _TEXT,
                "src status code message actiontaken caller assignedto rxchannel pharmacyname reffromname",
            ),
            (_TEXT, "reftoname filename reviewername"),
            (_TIME, "logdate utclogdate refenddate apptdate modifieddate"),
        ),
        optional=_build_schema(
            (
                _LONG,
                "extnhxreftxid refreqid nhxmsgtxid refid facilityid pncatid pnitemid scanbyid",
            ),
            (_LONG, "publishtoemployerid"),
            (
                _INT,
                "virtualflag p2pdeliverystatus cptunitsallowed cptunitsused publishtoehx",
            ),
            (_INT, "publishtoemployerportal portalboxupload migrateflag"),
            (
                _TEXT,
                "csaschedule transactiontime authtype reffromp2pnpi reftop2pnpi referral360id customname",
            ),
            (_TEXT, "scannedby attachto dirpath ftpserver injuryid"),
            (_TIME, "refstdate expirydate servicedate"),
        ),
        owner="encounterid",
        shared="id encounterid deleteflag",
        sources={
            "encstatushistory": SourceSpec("status logdate utclogdate"),
            "transcriptions": SourceSpec(
                "userid reviewerid status readstatus transtype"
            ),
            "telenc": SourceSpec(
                "userid pmcid priority caller message actiontaken assignedto logdate virtualflag"
            ),
            "rxhub_scriptlog": SourceSpec(
                "itemid rxchannel pharmacyname logdate csaschedule transactiontime"
            ),
            "edi_dfr_cptdiagnosismap": SourceSpec("itemid code"),
            "referral": SourceSpec(
                "patientid reffrom refto reffromname reftoname insid fromfacility tofacility speciality status"
                " message priority visitsallowed visitsused logdate refenddate apptdate modifieddate extnhxreftxid"
                " refreqid nhxmsgtxid p2pdeliverystatus cptunitsallowed cptunitsused authtype reffromp2pnpi"
                " reftop2pnpi referral360id refstdate",
                owner="patientid",
            ),
            "document": SourceSpec(
                "patientid doc_type filename message reviewerid reviewername review reftype priority logdate refid"
                " facilityid pncatid pnitemid scanbyid publishtoemployerid publishtoehx publishtoemployerportal"
                " portalboxupload migrateflag customname scannedby attachto dirpath ftpserver injuryid expirydate"
                " servicedate",
                owner="patientid",
            ),
        },
    ),
    "lookups": TableSpec(
        required=_build_schema(
            (_LONG, "id parentid feeschedid"),
            (_INT, "displayindex deleteflag pos mailorder eprescribe telemedvisit"),
            (
                _TEXT,
                "src name code descr itemtype xmlpath address1 address2 city state zip phone fax timezonecode",
            ),
        ),
        optional=_build_schema(
            (_LONG, "supplierid"),
            (
                _INT,
                "faxdialingcountryid epcsenabled pillpasslocation showpathologydetail vmsgexclude ppdcheckst",
            ),
            (_INT, "viscount ignoreprocedurevalidations documentstructuredresults"),
            (
                _TEXT,
                "email faxprefix phoneext servicelevel eprescribeenabledby crossstreet gender dose facilityname",
            ),
        ),
        shared="id name deleteflag",
        sources={
            "items": SourceSpec(
                "code descr itemtype xmlpath displayindex parentid supplierid showpathologydetail vmsgexclude"
                " ppdcheckst viscount ignoreprocedurevalidations documentstructuredresults gender dose"
            ),
            "edi_facilities": SourceSpec(
                "code address1 address2 city state zip pos timezonecode"
            ),
            "pharmacy": SourceSpec(
                "code address1 address2 city state zip phone fax mailorder eprescribe faxdialingcountryid"
                " epcsenabled pillpasslocation email faxprefix phoneext servicelevel eprescribeenabledby crossstreet"
            ),
            "insurance": SourceSpec("city state feeschedid"),
            "definition": SourceSpec("descr"),
            "mcmp_dxcode": SourceSpec("code"),
            "obhistoryids": SourceSpec(""),
            "bodysites": SourceSpec("code"),
            "documentfolders": SourceSpec("code facilityname"),
            "edi_speciality": SourceSpec(""),
            "visitcodes": SourceSpec("telemedvisit"),
            "slidingscalesetup": SourceSpec(""),
            "referralstatus": SourceSpec(""),
            "allergytypes": SourceSpec(""),
            "allergycriticality": SourceSpec(""),
            "config": SourceSpec("descr"),
        },
    ),
    "api_payloads": TableSpec(
        required=_build_schema(
            (_LONG, "captureid patientid policyid encounterid"),
            (_TEXT, "resource payload"),
            (_TIME, "capturedat"),
        ),
        optional=_build_schema((_LONG, "recordid")),
    ),
}

# Tables from the source database. api_payloads is excluded because it holds API responses.
DATABASE_TABLES = tuple(name for name in TABLES if name != "api_payloads")

TABLE_BY_SOURCE: Mapping[str, str] = {
    source: name for name, table in TABLES.items() for source in table.sources
}


def _can_cast_losslessly(actual: DataType, expected: DataType) -> bool:
    """Return whether the scalar type ``actual`` can be cast to ``expected`` without data loss."""
    if actual in _INTEGER_WIDTHS and expected in _INTEGER_WIDTHS:
        return _INTEGER_WIDTHS[actual] <= _INTEGER_WIDTHS[expected]
    return actual == expected or isinstance(actual, NullType)


def _find_schema_errors(
    actual: DataType, expected: DataType, path: str, allow_missing: bool
) -> Iterator[str]:
    if isinstance(actual, StructType) and isinstance(expected, StructType):
        actual_types = {column.name.lower(): column.dataType for column in actual}
        for column in expected:
            name = f"{path}.{column.name}" if path else column.name
            if column.name in actual_types:
                yield from _find_schema_errors(
                    actual_types[column.name], column.dataType, name, allow_missing
                )
            elif not allow_missing:
                yield f"column {name} is missing"
    elif isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        yield from _find_schema_errors(
            actual.elementType, expected.elementType, path, allow_missing
        )
    elif not _can_cast_losslessly(actual, expected):
        yield f"column {path} is {actual.simpleString()}, expected {expected.simpleString()}"


def check_schema(
    name: str,
    actual: StructType,
    required: StructType,
    optional: StructType | None = None,
) -> None:
    """Validate the schema of table ``name``, raising a ``SchemaError`` that lists all missing or mistyped columns."""
    errors = [
        *_find_schema_errors(actual, required, "", False),
        *_find_schema_errors(actual, optional or StructType(), "", True),
    ]
    if errors:
        raise SchemaError(
            f"{name} does not fit its declared schema: {'; '.join(dict.fromkeys(errors))}"
        )
