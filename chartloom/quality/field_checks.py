"""Validate captured payloads and exported documents against the field catalogs."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    NullType,
    NumericType,
    StructType,
    VariantType,
)

from chartloom.concurrency import run_concurrently
from chartloom.extracts.appointments import APPOINTMENTS
from chartloom.extracts.coverage import COVERAGE
from chartloom.extracts.directories import LOCATIONS, PRACTITIONERS
from chartloom.extracts.patients import PATIENTS
from chartloom.extracts.slots import SLOTS
from chartloom.functions.columns import project
from chartloom.functions.dates import UNRECORDED_DATE_SENTINEL, PENDING_DATE_SENTINEL
from chartloom.functions.json_values import (
    json_object,
    json_type,
    get_json_field,
    value_text,
)
from chartloom.payloads.captures import get_current_captures
from chartloom.quality.field_rules import (
    ALL_RULES,
    DATE_FORMATS,
    FORMAT_PATTERNS,
    US_DATE_FORMAT,
    MONITORED_RULES,
    FieldRule,
)
from chartloom.sources.sinks import write_table
from chartloom.sources.snapshot import SnapshotOrFolder, open_snapshot
from chartloom.sources.storage import resolve_output_dir, stage

CATALOGUED_RESOURCES = {
    "patient": PATIENTS,
    "appointment": APPOINTMENTS,
    "coverage": COVERAGE,
    "location": LOCATIONS,
    "practitioner": PRACTITIONERS,
    "slot": SLOTS,
}

_VERDICTS = ("absent", "wrong_type", "blank", "bad_value", "sentinel", "valid")
_ABSENT, _WRONG_TYPE, _BLANK, _BAD_VALUE, _SENTINEL, _VALID = range(len(_VERDICTS))


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _verdict_sql(rule: FieldRule, text: str, is_absent: str, is_wrong_type: str) -> str:
    """Build a SQL CASE expression for a value's verdict, including only the checks that the rule defines.

    ``text``, ``is_absent`` and ``is_wrong_type`` are SQL expressions. A catalog has hundreds of rules, and Spark
    plans them far faster from SQL strings than from Column objects.
    """
    cases = [(is_absent, _ABSENT), (is_wrong_type, _WRONG_TYPE)]
    if rule.jsontype == "string":
        cases.append((f"rtrim({text}) = ''", _BLANK))
    if rule.codes is not None:
        cases.append(
            (
                f"NOT array_contains(array({', '.join(map(_quote_sql_string, rule.codes))}), {text})",
                _BAD_VALUE,
            )
        )
    for bound, operator in ((rule.low, "<"), (rule.high, ">")):
        if bound is not None:
            cases.append(
                (f"try_cast({text} AS double) {operator} {float(bound)}", _BAD_VALUE)
            )
    if rule.format:
        anchored_pattern = _quote_sql_string(rf"\A(?:{FORMAT_PATTERNS[rule.format]})\z")
        cases.append((f"{text} NOT RLIKE {anchored_pattern}", _BAD_VALUE))
    if rule.format in DATE_FORMATS:
        us_to_iso = f"concat(right({text}, 4), '-', replace(left({text}, 5), '/', '-'))"
        iso_date = us_to_iso if rule.format == US_DATE_FORMAT else f"left({text}, 10)"
        cases.append(
            (f"coalesce(year(try_cast({iso_date} AS date)), 0) = 0", _BAD_VALUE)
        )
        cases.append(
            (
                f"{iso_date} IN ('{PENDING_DATE_SENTINEL}', '{UNRECORDED_DATE_SENTINEL}')",
                _SENTINEL,
            )
        )
    return f"CASE {' '.join(f'WHEN {condition} THEN {verdict}' for condition, verdict in cases)} ELSE {_VALID} END"


def _build_rule_report(
    verdict_counts: DataFrame, rules: Sequence[FieldRule]
) -> DataFrame:
    """Pivot ``(rule, verdict, count)`` rows into one row for every rule, with its ``resource``, ``field`` and ``path``."""
    rule_ids = verdict_counts.sparkSession.range(
        len(rules), numPartitions=1
    ).selectExpr("int(id) AS rule")
    sums = [
        F.expr(f"sum(if(verdict = {code}, count, 0)) AS {name}")
        for code, name in enumerate(_VERDICTS)
    ]
    attributes = ("resource", "field", "path", "required")
    rule_columns = {
        name: F.lit([getattr(rule, name) for rule in rules])[F.col("rule")]
        for name in attributes
    }
    return (
        verdict_counts.unionByName(rule_ids, allowMissingColumns=True)
        .groupBy("rule")
        .agg(*sums)
        .withColumns(rule_columns)
    )


def catalog_violations(
    spark: SparkSession,
    source: SnapshotOrFolder,
    output: str | None = None,
    rules: Sequence[FieldRule] = MONITORED_RULES,
) -> DataFrame:
    """Count, per rule, the current captures whose field is absent, mistyped, blank, invalid, a sentinel or valid.

    Each mistyped or invalid value is written to ``violations`` with its capture. Rules must not target fields
    inside lists.
    """
    if list_paths := [rule.path for rule in rules if "[]" in rule.parent]:
        raise ValueError(f"A capture has no single value for {', '.join(list_paths)}.")
    captures = get_current_captures(
        open_snapshot(spark, source), *sorted({rule.resource for rule in rules})
    )
    fields = [
        F.when(
            F.col("resource") == rule.resource,
            json_object(rule=F.lit(index), value=get_json_field("document", rule.path)),
        )
        for index, rule in enumerate(rules)
    ]
    capture_columns = "resource recordid captureid capturedat"
    exploded = captures.withColumn("field", F.explode(F.array(*fields))).filter(
        "field IS NOT NULL"
    )
    field_values = project(
        exploded,
        capture_columns,
        "field.rule",
        found=json_type("field.value"),
        text=value_text("field.value"),
    )

    def build_verdict_sql(rule: FieldRule) -> str:
        accepted_types = ", ".join(map(_quote_sql_string, rule.accepted_types))
        return _verdict_sql(
            rule,
            "text",
            "coalesce(found, 'null') = 'null'",
            f"found NOT IN ({accepted_types})",
        )

    when_clauses = " ".join(
        f"WHEN {index} THEN {build_verdict_sql(rule)}"
        for index, rule in enumerate(rules)
    )
    verdicts = stage(
        field_values.withColumn("verdict", F.expr(f"CASE rule {when_clauses} END"))
    )
    violations = project(
        verdicts.filter(F.col("verdict").isin(_WRONG_TYPE, _BAD_VALUE)),
        capture_columns,
        jsonpath=F.lit([rule.path for rule in rules])[F.col("rule")],
        jsontype="found",
        value="text",
        verdict=F.lit(list(_VERDICTS))[F.col("verdict")],
    )
    write_table(
        violations,
        f"{resolve_output_dir(spark, output, 'catalog_violations')}/violations",
    )
    return _build_rule_report(
        verdicts.groupBy("rule", "verdict").count(), rules
    ).select("resource", "field", *_VERDICTS)


def _json_type_of(data_type: DataType) -> str:
    json_types = {
        IntegralType: "integer",
        NumericType: "number",
        BooleanType: "boolean",
    }
    json_types |= {ArrayType: "array", StructType: "object"}
    return next(
        (
            name
            for spark_type, name in json_types.items()
            if isinstance(data_type, spark_type)
        ),
        "string",
    )


def _resolve_field_path(
    expr: str, data_type: DataType, path: str
) -> tuple[str, DataType]:
    """Return the SQL expression and type of the struct field at ``path`` (like ``.a.b``), or NULL if it is missing."""
    for name in path.split(".")[1:]:
        if not (isinstance(data_type, StructType) and name in data_type.names):
            return "NULL", NullType()
        expr = f"{expr}.`{name}`"
        data_type = data_type[name].dataType
    return expr, data_type


def _field_verdict_sql(
    rule: FieldRule, parent_expr: str, parent_type: DataType, path: str
) -> str:
    value_expr, value_type = _resolve_field_path(parent_expr, parent_type, path)
    json_type_expr = _quote_sql_string(_json_type_of(value_type))
    if isinstance(value_type, VariantType):
        json_type_expr = (
            f"if(schema_of_variant({value_expr}) = 'BIGINT', 'integer', 'string')"
        )
    is_wrong_type = f"{json_type_expr} NOT IN ({', '.join(map(_quote_sql_string, rule.accepted_types))})"
    return _verdict_sql(
        rule, f"string({value_expr})", f"{value_expr} IS NULL", is_wrong_type
    )


def count_document_verdicts(
    documents: DataFrame, resource: str, rules: Sequence[FieldRule]
) -> DataFrame:
    """Apply a resource's rules to the struct column ``document`` and return ``(rule, verdict, count)`` rows.

    The struct's schema already determines each field's JSON type, so nothing is serialised or parsed.
    Documents with identical verdicts are aggregated before they are exploded by field.
    """
    schema = documents.schema["document"].dataType
    verdict_columns, map_entries = [], []
    for index, rule in enumerate(rules):
        if rule.resource != resource:
            continue
        path, list_marker, element_path = rule.path.partition("[]")
        if list_marker:
            list_expr, list_type = _resolve_field_path("document", schema, path)
            if not isinstance(list_type, ArrayType):
                continue
            element_verdict = _field_verdict_sql(
                rule, "entry", list_type.elementType, element_path
            )
            verdict_expr = f"transform({list_expr}, entry -> {element_verdict})"
        else:
            verdict_expr = _field_verdict_sql(rule, "document", schema, path)
        verdict_columns.append(f"{verdict_expr} AS v{index}")
        map_entries.append(
            f"{index}, v{index}" if list_marker else f"{index}, array(v{index})"
        )
    document_verdicts = documents.selectExpr(*verdict_columns)
    return (
        document_verdicts.groupBy(*document_verdicts.columns)
        .count()
        .selectExpr(
            f"explode(map({', '.join(map_entries)})) AS (rule, verdicts)", "count"
        )
        .select("rule", F.explode("verdicts").alias("verdict"), "count")
    )


def catalog_check_all_fields(
    spark: SparkSession,
    source: SnapshotOrFolder,
    rules: Sequence[FieldRule] = ALL_RULES,
) -> DataFrame:
    """Validate the documents of the six catalogued resources against their full catalogs before delivery.

    Returns one row per resource and ``path``. A field ``passes`` if no value is mistyped or invalid and, when the
    field is ``required``, none is absent.
    """
    snapshot = open_snapshot(spark, source)

    def validate_resource(name: str) -> DataFrame:
        resource = CATALOGUED_RESOURCES[name]
        documents = resource.table(snapshot).select(
            resource.documents.body().alias("document")
        )
        return stage(count_document_verdicts(documents, name, rules))

    tasks = [
        partial(validate_resource, name)
        for name in dict.fromkeys(rule.resource for rule in rules)
    ]
    report = _build_rule_report(
        reduce(DataFrame.union, run_concurrently(spark, tasks)), rules
    )
    passes = F.expr("wrong_type + bad_value + if(required, absent, 0) = 0")
    return project(report, "resource path required", *_VERDICTS, passes=passes)
