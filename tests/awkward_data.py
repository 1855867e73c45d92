"""Generator for a small snapshot full of edge cases. All names and texts are synthetic.

Values come from low-cardinality domains, so ties, duplicates, orphaned rows and collisions are common. Foreign keys
are skewed: one hot key of each kind holds about a third of the rows.
"""

import json
import random
from datetime import date, datetime, timedelta

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from chartloom.sources.schemas import TABLES

_ROWS_PER_TABLE = {
    "enc": 420,
    "users": 70,
    "insurancedetail": 130,
    "schedule_rules": 90,
    "labdata": 150,
    "oldrxmain": 200,
    "assessment_rx_history": 300,
    "api_payloads": 260,
}
_ROWS_PER_SOURCE = {
    "order_details": 260,
    "chart_entries": 110,
    "workflow_records": 130,
    "lookups": 9,
}

_EDGE_CASE_STRINGS = [
    "",
    " ",
    "Ash",
    "ash ",
    " Ash",
    "ASH",
    "van Élm",
    "9",
    "10",
    'say "hi"\n\\',
    "\tTab",
    "/a/b",
    "�",
    "😀",
]
_DATE_STRINGS = [
    *[
        "",
        "  ",
        "7/1/1990",
        "07/02/1990",
        "1990-07-01",
        " 2/29/2000 ",
        "02/30/2001",
        "2026-7-1",
        "1990-07-01\n",
        "n/a",
    ],
    *[
        "01/01/1900",
        "1901-01-01",
        "12/31/9999",
        "2026-06-30",
        "2026-07-01",
        "7/2/2026",
        "2026-07-06",
        "2025-12-01",
    ],
]
_INTEGER_STRINGS = [
    "",
    " ",
    "0",
    "007",
    " 42 ",
    "-1",
    "+1",
    "1.5",
    "12a",
    "9" * 18,
    "9" * 19,
    "1\n",
    "١٢",
    "2",
    "3",
]
_DECIMAL_STRINGS = [
    "",
    "20.75",
    "20.995",
    "20.994",
    "-0.5",
    "-20.999",
    "0.0",
    " 5 ",
    "1,250",
    ".5",
    "5.",
    "99999999.995",
]
_LAB_VALUES = [
    "4",
    "4.0",
    " 11 ",
    "11.000001",
    "3.99",
    "-1",
    "7",
    "",
    "<0.5",
    "positive",
    "1,250",
]
_LAB_RANGES = [
    "4-11",
    " 4.0 - 11 ",
    "<11",
    "> 4",
    "11-4",
    "4-4",
    "-1-4",
    "4-",
    "negative",
    "",
    "<=11",
]
_STATUSES = [
    "CHK",
    "CHK",
    "CHK",
    "chk  ",
    " CHK",
    "N/S",
    "PEN",
    "CAN",
    "CANC",
    "cancsms",
    " CANC",
    "",
    "Inactive ",
    "Ash",
]
_VISIT_TYPES = ["NP", "NP", "np ", " NP", "FU", "", " ", "TEL", " tel"]
_PHONES = [
    "010-555-0100",
    "(010) 555 0100",
    "010-555-0199",
    "000-000-0000",
    "555-0100",
    "",
    " ",
    " 010-555-0142 ",
]
_DATES = [
    *[date(2026, 7, day) for day in (1, 2, 2, 2, 6, 8, 9)],
    *[
        date(2026, 4, 7),
        date(2026, 4, 8),
        date(2026, 10, 8),
        date(2026, 10, 9),
        date(2026, 6, 1),
        date(2026, 5, 31),
    ],
    *[
        date(2025, 7, 2),
        date(2025, 7, 3),
        date(2025, 12, 31),
        date(2026, 1, 1),
        date(2026, 3, 8),
    ],
    *[date(1900, 1, 1), date(1901, 1, 1), date(1999, 12, 31), date(2000, 1, 1)],
]
_SECONDS_OF_DAY = [
    0,
    0.25,
    9000,
    32400,
    32400,
    32400,
    32400.5,
    34200,
    34200,
    34201,
    36000,
    43200,
    86399.999999,
]

_STRINGS_BY_COLUMN = {
    **dict.fromkeys(["dob", "startdate", "enddate"], _DATE_STRINGS),
    **dict.fromkeys(
        ["zip", "npi", "groupno", "subscriberno", "code", "bodysitecode"],
        _INTEGER_STRINGS,
    ),
    **dict.fromkeys(["visittype", "visittypeid"], _VISIT_TYPES),
    **dict.fromkeys(["umobileno", "upphone"], _PHONES),
    "copays": _DECIMAL_STRINGS,
    "status": _STATUSES,
    "flag": ["N", "H", " hh ", "l", "LL", "A", ""],
    "ethnicity": ["H", "nh ", " H", "ASKU", "UNK", "", "x"],
    "timetext": ["09:15:00.000", "        late", "9am", ""],
    "ufname": ["Ash", "ash ", " Ash", "Ash", "Élm", ""],
}
_STRINGS_BY_SOURCE = {
    ("labdatadetail", "propvalue"): _LAB_VALUES,
    ("labdatadetailrefrange", "propvalue"): _LAB_RANGES,
    ("oldrxdetail", "propvalue"): _INTEGER_STRINGS + _EDGE_CASE_STRINGS,
    ("definition", "name"): [
        "Take Route",
        "QUANTITY",
        "Formulation",
        "refills left",
        "Frequency",
        "",
        " ",
    ],
    ("config", "name"): [
        "EnableWebPortal",
        "enablewebportal ",
        " LockTimeStamp",
        "Administrator",
        "Other",
    ],
    ("items", "name"): [*_EDGE_CASE_STRINGS, "Ash TABLETS"],
    ("referralstatus", "name"): _STATUSES,
    **{
        (source, name): _EDGE_CASE_STRINGS[:4]
        for source in ("surgicalhistory", "hospitalization")
        for name in ("name", "datetext")
    },
}

# Maximum value per ID column. ID columns not listed here reference lookup table rows.
_ID_RANGES = {
    **dict.fromkeys(
        "patientid pid grid updid attendingdoctorid refprid rendprid reviewerid".split(),
        75,
    ),
    **dict.fromkeys(["encounterid", "prevencounterid"], 60),
    **dict.fromkeys(["reportid", "oldrxid", "policyid"], 40),
    **dict.fromkeys(["doctorid", "userid", "refto", "reffrom"], 4),
}
_JSON_SCALARS = [
    *[None, True, 0, 1, 7, -1, 100000, 20.75, 20.0, {}, [], [1, [2, {"deep": None}]]],
    *["", " ", "0", "1", "Y", "y", "$", "V", "Ash", 'say "hi"\n\\', "é", "[{"],
    *[
        "07/01/1990",
        "7/1/1990",
        "02/30/2001",
        "01/01/1900",
        "2026-07-01",
        "1901-01-01",
        "09:00:00",
        "24:00:00",
    ],
]


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def reference(self, max_id: int) -> int:
        return (
            1
            if self.random.random() < 1 / 3
            else self.random.choice([*range(-1, max_id + 1), 999])
        )

    def value(self, source: str, name: str, data_type: DataType) -> object:
        choice = self.random.choice
        if self.random.random() < 0.1:
            return None
        if isinstance(data_type, StructType):
            return {
                column.name: self.value(source, column.name, column.dataType)
                for column in data_type
            }
        if isinstance(data_type, ArrayType):
            return [
                self.value(source, name, data_type.elementType)
                for _ in range(choice([0, 1, 2, 4]))
            ]
        if isinstance(data_type, StringType):
            return choice(
                _STRINGS_BY_SOURCE.get((source, name))
                or _STRINGS_BY_COLUMN.get(name, _EDGE_CASE_STRINGS)
            )
        if isinstance(data_type, DateType):
            return choice(
                _DATES + ([None] * 9 if name == "enddate" else [date(2026, 1, 1)] * 9)
            )
        if isinstance(data_type, TimestampNTZType):
            return datetime.combine(choice(_DATES), datetime.min.time()) + timedelta(
                seconds=choice(_SECONDS_OF_DAY)
            )
        if name == "propid" and source in ("social", "oldrxdetail"):
            return choice(
                [83, 91, 5] if source == "social" else [*range(46, 54), *range(8)]
            )
        if isinstance(data_type, LongType):
            return self.reference(_ID_RANGES.get(name, 8))
        values_by_column = {
            "displayindex": [-1, 1, 2, 9999, 10000],
            "weekday": [0, 1, 3, 4, 4, 4, 7, 8],
        }
        is_sparse_flag = name in (
            "deleteflag",
            "deceased",
            "optout",
            "inactive",
            "inactiveflag",
            "cancelled",
        )
        return choice(
            values_by_column.get(name)
            or ([0] * 8 + [1, 2] if is_sparse_flag else [-1, 0, 1, 1, 1, 2, 3])
        )

    def row(self, source: str, schema: StructType, **overrides: object) -> dict:
        return {
            column.name: self.value(source, column.name, column.dataType)
            for column in schema
        } | overrides

    def members(self, field_names: str) -> dict:
        return {
            name: self.random.choice(_JSON_SCALARS)
            for name in field_names.split()
            if self.random.random() < 0.85
        }

    def payload(self, resource: str) -> str | None:
        choice = self.random.choice
        if resource == "patient":
            fields = "firstName lastName gender city address1 zip needsTranslator birthDate selfPay ethnicity a.b"
            policies = [
                {
                    **self.members("seqNo endDate"),
                    "ptInsId": choice([1, 2, 3, 4, "1", None]),
                }
                for _ in range(3)
            ]
            body = {
                **self.members(f"{fields} primaryServiceLocation"),
                "a": {"b": 1},
                "insurances": choice(
                    [policies, policies, [], [7, *policies], {"ptInsId": 1}]
                ),
                "responsibleParty": choice(
                    [self.members("guarantorId"), None, "nobody"]
                ),
            }
        elif resource == "coverage":
            fields = "id patientId seqNo SEQNO groupNo coPay copayType assignBenefits encEligibilityStatus startDate"
            body = choice(
                [{"InsuranceDetail": self.members(fields)}] * 6
                + [{}, {"InsuranceDetail": [1]}]
            )
        elif resource == "appointment":
            body = {
                "encId": "1",
                "encdata": self.members("date arrivedTime time ClaimReq"),
            }
        else:
            texts = [*_EDGE_CASE_STRINGS[:6], None, 5]
            entries = [
                {"surgicalReason": choice(texts), "surgicalDate": choice(texts)}
                for _ in range(choice([0, 2, 6]))
            ]
            body = entries + choice([[], [], [None, "text", [], {}]])
        text = json.dumps(
            body, indent=choice([None, 1]), ensure_ascii=choice([True, False])
        )
        invalid_payloads = [
            None,
            "",
            text[:-1],
            f"{text} x",
            f"{text}]",
            f"{text},{text}",
            '{"a":1,"a":2}',
            '{"error":null}',
            "7",
        ]
        return (
            choice([*invalid_payloads, "{}", "[]"])
            if self.random.random() < 0.3
            else choice([text, f"\n {text} "])
        )


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table, honoring only the not-null and uniqueness constraints on keys."""
    generator = _RowGenerator(seed)
    rows: dict[str, list[dict]] = {}
    for name, count in _ROWS_PER_TABLE.items():
        schema = TABLES[name].required
        rows[name] = [
            generator.row(name, schema, **{schema.names[0]: key})
            for key in range(-1, count)
        ]
    for user in rows["users"]:
        user["usertype"] = (
            "patient"
            if user["uid"] == 1
            else generator.random.choice(["patient"] * 3 + ["doctor", "staff"])
        )
    for capture in rows["api_payloads"]:
        capture["resource"] = generator.random.choice(
            ["patient", "coverage", "appointment", "surgical"]
        )
        capture["payload"] = generator.payload(capture["resource"])
    for name, count in _ROWS_PER_SOURCE.items():
        table, is_keyed = TABLES[name], name in ("workflow_records", "lookups")
        rows[name] = []
        for source in table.sources:
            source_schema = StructType(
                [
                    column
                    for column in table.required
                    if column.name in table.columns_of(source)
                ]
            )
            keys = generator.random.sample(range(count + 1), count)
            rows[name] += [
                generator.row(
                    source,
                    source_schema,
                    src=source,
                    **({"id": key} if is_keyed else {}),
                )
                for key in keys
            ]
        rows[name].append(
            generator.row(
                "other",
                table.required,
                src="not known/yet",
                **({"id": 1} if is_keyed else {}),
            )
        )
    for name in ("schedule_rules", "order_details", "chart_entries", "api_payloads"):
        rows[name] += generator.random.sample(rows[name], len(rows[name]) // 8)
    for table_rows in rows.values():
        generator.random.shuffle(table_rows)
    return rows
