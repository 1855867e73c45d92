"""Build snapshot tables from the record system's much larger set of native tables.

Side tables are joined to their parent table, and tables of the same kind are unioned. Nothing is materialized,
so Spark prunes the sources and side tables that a job does not use from its plan.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartloom.functions.columns import case_when
from chartloom.functions.text import match_key
from chartloom.operators.picks import latest_per_key
from chartloom.sources.readers import TableReader
from chartloom.sources.schemas import TABLES, SchemaError, check_schema

# Mappings from native to snapshot column names, per native table. Names are compared in lowercase.
_DELETE_FLAGS = {"delflag": "deleteflag", "teldeleteflag": "deleteflag"}
_COLUMN_RENAMES = {
    "users": {"language": "lang"},
    "patients": {"pid": "uid", "language": "patientlang"},
    "patientinfo": {"pid": "uid"},
    "doctors": {"doctorid": "uid"},
    "insurance": {
        "insid": "id",
        "insurancename": "name",
        "insurancecity": "city",
        "insurancestate": "state",
    },
    "slidingscalesetup": {"feescheduleid": "id", "feeschedule": "name"},
    "edi_facilities": {"addressline1": "address1", "addressline2": "address2"},
    "pharmacy": {
        "pmcid": "id",
        "ncpdpid": "code",
        "mailorderpharmacy": "mailorder",
        "eprescribeenabled": "eprescribe",
        "pharmacyaddress": "address1",
        **{
            f"pharmacy{name}": name
            for name in "name address2 city state zip phone fax email faxprefix phoneext".split()
        },
    },
    "enc": {"date": "encdate", "time": "timetext"},
    "enc_ins_claimdata": {"encid": "encounterid", "insid": "claiminsid"},
    "encstatushistory": {"encid": "encounterid"},
    "visitcodes": {"codeid": "id"},
    "telenc": {"ticketid": "id", "uid": "userid"},
    "transcriptions": {
        "transcriptionid": "id",
        "assignedtoid": "userid",
        "reviewedbyid": "reviewerid",
        "type": "transtype",
    },
    "workhours": {"id": "hoursid"},
    "visittyperules": {"setid": "hoursid"},
    "referral": {
        "referralid": "id",
        "refencid": "encounterid",
        "reason": "message",
        "date": "logdate",
    },
    "referralstatus": {"status": "name"},
    "edi_speciality": {"speciality": "name"},
    "nhxreferral": {"apuid": "id"},
    "document": {
        "docid": "id",
        "encid": "encounterid",
        "description": "message",
        "scandate": "logdate",
    },
    "documentfolders": {"catid": "code"},
    "items": {"itemid": "id", "itemname": "name", "itemdesc": "descr", "vmid": "code"},
    "itemparam": {"itemid": "id"},
    "billablelab": {"code": "id"},
    "labdata": {"result": "labresult"},
    "labdatadetail": {"value": "propvalue"},
    "labdatadetailrefrange": {"itemid": "propid", "range": "propvalue"},
    "assessment_lab_history": {
        "labid": "reportid",
        "asmtid": "propid",
        "icdcode": "propvalue",
    },
    "bodysites": {"bodysitecode": "code", "bodysitename": "name"},
    "config": {"value": "descr"},
    "oldrxdetail": {"prop": "propid", "value": "propvalue"},
    "definition": {"defnum": "id", "itemname": "name", "itemvalue": "descr"},
    "diagnosis": {"slno": "id"},
    "edi_dfr_cptdiagnosismap": {"diagnosisitemid": "itemid", "diagnosiscode": "code"},
    "mcmp_dxcode": {"itemid": "id", "itemname": "name"},
    "allergies": {
        "drug": "name",
        "allergy": "notes",
        "type": "code",
        "onsetdate": "datetext",
    },
    "allergytypes": {"type": "name"},
    "allergycriticality": {"type": "name"},
    "immunizations": {
        "immunizationid": "id",
        "givenbyid": "userid",
        "vaccinename": "name",
        "dosenumber": "code",
        "immstatus": "status",
    },
    "problemlist": {
        "slno": "id",
        "asmtid": "itemid",
        "condition": "name",
        "problemtype": "code",
        "wustatus": "status",
        "onsetdate": "datetext",
    },
    "social": {"value": "notes"},
    "surgicalhistory": {"reason": "name", "date": "datetext"},
    "hospitalization": {"reason": "name", "date": "datetext"},
    "obhistoryids": {"itemid": "id"},
}

# Per parent table: the join key of its one-to-one side tables and the columns that each one adds.
_SIDE_TABLES = {
    "users": ("uid", {"patientinfo": "registryenabled"}),
    "enc": (
        "encounterid",
        {
            "enc_billingdata": "claimnote",
            "encounterdata": "notesstatus",
            "enc_utctimes": "utctimein utctimeout utcarrtime utcdeptime",
        },
    ),
    "referral": ("id", {"nhxreferral": "nhxmsgtxid"}),
    "items": (
        "id",
        {
            "itemparam": "ppdcheckst viscount dose",
            "billablelab": "ignoreprocedurevalidations documentstructuredresults",
        },
    ),
    "labdata": (
        "reportid",
        {
            "labdataex": "bodysitecode interfacestatus aqrejectionreason exceptionreasonid exceptionreasoncomment"
        },
    ),
}
_PATIENT_COLUMNS = """
    grid attendingdoctorid refprid rendprid pmcid deffeeschid optreasonid selfpay textenabled voiceenabled deceased
    btranslator enableletters isptoptsout optout grrel isgrpt ptstatus controlno employerphone insname pharmacyname
    vfc straddress city state zip ethnicity race patientlang lognotes relinfo rxconsent regdate"""
_DOCTOR_COLUMNS = (
    "regp2pnpi inactive providerstatus printname providercode npi speciality"
)

# Sources with no primary key, and columns that some installations lack.
_KEYLESS_TABLES = ("encstatushistory", "bodysites", "config")
_OPTIONAL_COLUMNS = {
    "encstatushistory": "status",
    "telenc": "logdate",
    "rxhub_scriptlog": "logdate",
    "visitcodes": "name",
}


class NativeTableAdapter:
    """Adapts a native table reader to return snapshot tables."""

    def __init__(self, reader: TableReader):
        self._read = reader

    def __call__(self, name: str) -> DataFrame:
        if TABLES[name].sources:
            return self._stacked(name)
        custom_builders = {
            "users": self._people,
            "enc": self._encounters,
            "schedule_rules": self._rules,
            "oldrxmain": self._prescriptions,
        }
        return (
            custom_builders[name]() if name in custom_builders else self._native(name)
        )

    def require(self, source: str, column: str) -> None:
        """Raise ``SchemaError`` if ``source`` lacks ``column``, for jobs that need an otherwise optional column."""
        if column not in self._native(source).columns:
            raise SchemaError(
                f"This job needs the column {column}, which {source} lacks."
            )

    def _native(self, name: str) -> DataFrame:
        """Read a native table, apply snapshot column names, cast booleans to integers and join its side tables."""
        df, renames = self._read(name), _DELETE_FLAGS | _COLUMN_RENAMES.get(name, {})
        dtypes = {column.lower(): dtype for column, dtype in df.dtypes}
        source_by_target = {
            column: column for column in dtypes if column not in renames
        }
        source_by_target |= {
            target: column for column, target in renames.items() if column in dtypes
        }
        expressions = {
            column: f"int(`{column}`)" if dtype == "boolean" else f"`{column}`"
            for column, dtype in dtypes.items()
        }
        df = df.selectExpr(
            *[
                f"{expressions[column]} AS `{target}`"
                for target, column in source_by_target.items()
            ]
        )
        join_key, side_tables = _SIDE_TABLES.get(name, ("", {}))
        for side_table, columns in side_tables.items():
            df = _join_side_table(df, self._native(side_table), [join_key], columns)
        return df

    def _stacked(self, name: str) -> DataFrame:
        table, source_dfs = TABLES[name], []
        for source in table.sources:
            df = self._native(source)
            df = df.select(
                *[column for column in table.columns_of(source) if column in df.columns]
            )
            if source in _KEYLESS_TABLES and "id" not in df.columns:
                df = df.distinct().withColumn("id", F.xxhash64(*df.columns))
            if "status" in df.columns:
                df = df.withColumn("status", F.col("status").cast("string"))
            required_columns = set(table.columns_of(source)) - {
                "deleteflag",
                _OPTIONAL_COLUMNS.get(source),
            }
            required_schema = StructType(
                [field for field in table.required if field.name in required_columns]
            )
            check_schema(source, df.schema, required_schema, table.schema)
            source_dfs.append(df.withColumn("src", F.lit(source)).to(table.schema))
        return reduce(DataFrame.union, source_dfs)

    def _people(self) -> DataFrame:
        users_df = self._native("users")
        for role, columns in (
            ("patients", _PATIENT_COLUMNS),
            ("doctors", _DOCTOR_COLUMNS),
        ):
            role_df = self._native(role).withColumn(role, F.lit(True))
            users_df = _join_side_table(
                users_df, role_df, ["uid"], f"{role} {columns}", "full"
            )
        for config_column, table in (
            ("textconfig", "txtenabledpatients"),
            ("voiceconfig", "voiceptmsgconfig"),
        ):
            # Only the entry with the highest ID is ever active, so the others are not collected.
            config_df = self._native(table).select(
                "uid", "id", F.array(F.struct("*")).alias(config_column)
            )
            users_df = users_df.join(
                latest_per_key(config_df, ["uid"], ["id"], [config_column]),
                "uid",
                "left",
            )
        user_type = case_when(
            [(F.col("patients"), "patient"), (F.col("doctors"), "doctor")], "staff"
        )
        enriched_df = users_df.withColumns(
            {"usertype": user_type, "lang": F.coalesce("patientlang", "lang")}
        )
        return enriched_df.drop("patients", "doctors", "patientlang")

    def _encounters(self) -> DataFrame:
        first_claims_df = self._native("enc_ins_claimdata").filter("displayindex = 1")
        return _join_side_table(
            self._native("enc"), first_claims_df, ["encounterid"], "claiminsid"
        )

    def _rules(self) -> DataFrame:
        sets_df = self._native("workinghourssets").select(
            "setid", "userid", "startdate", "enddate", "deleteflag"
        )
        hours_df = self._native("workhours").select(
            "setid", "hoursid", "facilityid", "weekday"
        )
        rules_df = self._native("visittyperules").select(
            "hoursid", "visittypeid", "starttime", "endtime", "totalvisits"
        )
        return sets_df.join(hours_df, "setid").join(rules_df, "hoursid").drop("hoursid")

    def _prescriptions(self) -> DataFrame:
        main_df, additional_info_df = (
            self._native(name).withColumn("number", match_key("rxorderno"))
            for name in ("oldrxmain", "oldrxmain_addlinfo")
        )
        columns = "pharmacyid documenteduserid daw additionalinstructions"
        return _join_side_table(
            main_df, additional_info_df, ["oldrxid", "number"], columns
        ).drop("number")


def _join_side_table(
    parent_df: DataFrame,
    side_df: DataFrame,
    keys: list[str],
    columns: str,
    how: str = "left",
) -> DataFrame:
    """Join the ``columns`` that exist in a side table, deduplicating it to the row that sorts highest per key."""
    side_columns = [column for column in columns.split() if column in side_df.columns]
    return parent_df.drop(*side_columns).join(
        latest_per_key(side_df.dropna(subset=keys), keys, side_columns, side_columns),
        keys,
        how,
    )
