"""Build JSON objects from columns, and inspect JSON with an unknown schema as VARIANT values."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.columns import ColumnOrName, col, prevent_inlining, case_when
from chartloom.functions.json_tokens import truncate_json

CONTAINER_TYPES = ("object", "array")

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# VARIANT stores short numbers exactly. Others are parsed as strings, prefixed with a random marker to avoid collisions.
_SHORT_NUMBER_PATTERN = r"-?[0-9]{1,18}+(?:\.[0-9]{1,18}+)?+(?![0-9.eE])"
_NEXT_UNSAFE_NUMBER_PATTERN = rf'\G((?:[^"0-9-]++|{_STRING_PATTERN}|{_SHORT_NUMBER_PATTERN})*+)(-?[0-9][-+.0-9eE]*+)'
_NUMBER_MARKER = f"{uuid.uuid4().hex}#"

# Numbers with a larger absolute exponent are left in scientific notation.
_MAX_EXPONENT = 1_000_000


def json_object(members: str = "", /, **sources: ColumnOrName) -> Column:
    """Build a struct from the space-separated ``members`` in order, followed by any additional keyword fields.

    Each field is read from the column of the same name (case-insensitive) unless overridden in ``sources``.
    """
    listed_fields = members.split()
    field_names = listed_fields + [
        name for name in sources if name not in listed_fields
    ]
    return F.struct(
        *[
            col(sources[name]).alias(name) if name in sources else name
            for name in field_names
        ]
    )


def to_json_document(value: Column) -> Column:
    """Serialize to single-line JSON, omitting null fields regardless of the session configuration."""
    return F.to_json(value, {"ignoreNullFields": "true"})


def with_strict_json(df: DataFrame, output_col: str, json_col: str) -> DataFrame:
    """Parse ``json_col`` into ``output_col``, which is null unless it is exactly one JSON value with no duplicate keys.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the input is parsed
    as the first element of an array that must end with the input's own hash, which trailing content cannot supply.
    Valid JSON that exceeds the parser's limits is also null; ``json_tokens`` can distinguish it from malformed input.
    """
    checksum = F.xxhash64(json_col).cast("string")
    parsed_array = F.try_parse_json(
        F.concat(F.lit("["), json_col, F.lit(',"'), checksum, F.lit('"]'))
    )
    checksum_matches = F.try_variant_get(output_col, "$[1]", "string") == checksum
    return df.withColumn(output_col, prevent_inlining(parsed_array)).withColumn(
        output_col, F.when(checksum_matches, get_json_field(output_col, "$[0]"))
    )


def extract_brackets(text: ColumnOrName) -> Column:
    """Extract the brackets and braces from JSON text, ignoring those inside string literals."""
    return F.regexp_replace(text, rf'(?:{_STRING_PATTERN}|[^"\[\]{{}}]++)++', "")


def max_nesting_depth(brackets: ColumnOrName) -> Column:
    """Return the maximum nesting depth of a string produced by ``extract_brackets``."""

    def update_depth(acc: Column, bracket: Column) -> Column:
        depth = acc["level"] + F.when(bracket.isin("{", "["), 1).otherwise(-1)
        return json_object(level=depth, deepest=F.greatest(acc["deepest"], depth))

    return F.aggregate(
        F.split(brackets, ""),
        json_object(level=F.lit(0), deepest=F.lit(0)),
        update_depth,
    )["deepest"]


def parse_json_lossless(text: ColumnOrName) -> Column:
    """Parse valid JSON to a VARIANT, preserving numbers as written for ``json_type`` and ``value_text``.

    Returns null if the input exceeds the limits of Spark's parser.
    """
    return F.try_parse_json(
        F.regexp_replace(text, _NEXT_UNSAFE_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"')
    )


def parse_for_lookup(json_col: str) -> Column:
    """Parse with ``parse_json_lossless``, applying ``truncate_json`` to oversized input so other fields can be read."""
    return F.coalesce(
        parse_json_lossless(json_col), parse_json_lossless(truncate_json(json_col))
    )


def get_json_field(value: ColumnOrName, path: Column | str) -> Column:
    """Return the value at a JSON path: SQL null if it is missing, a VARIANT null if it is JSON null."""
    return F.try_variant_get(value, path, "variant")


def members(value: ColumnOrName) -> Column:
    """Return a JSON object's fields as a map, or null for any other type."""
    return col(value).try_cast("map<string,variant>")


def get_array_elements(value: ColumnOrName) -> Column:
    """Return a JSON array's elements, or null for any other type."""
    return col(value).try_cast("array<variant>")


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type (string, integer, number, boolean, null, object or array), or SQL null if missing.

    A number counts as an integer if it is written without a decimal point or exponent.
    """
    variant_schema = F.schema_of_variant(value)
    text = col(value).try_cast("string")
    scalar_type_map = F.expr(
        "map('STRING', 'string', 'BIGINT', 'integer', 'BOOLEAN', 'boolean', 'VOID', 'null')"
    )
    return case_when(
        [
            (F.isnull(value), None),
            (members(value).isNotNull(), "object"),
            (get_array_elements(value).isNotNull(), "array"),
            (
                text.startswith(_NUMBER_MARKER),
                F.when(text.rlike(r"#-?[0-9]+\z"), "integer").otherwise("number"),
            ),
        ],
        F.coalesce(F.try_element_at(scalar_type_map, variant_schema), F.lit("number")),
    )


def value_text(value: ColumnOrName) -> Column:
    """Return a string's content or the JSON text of any other value. JSON null becomes SQL null."""
    text = col(value).try_cast("string")
    without_markers = F.regexp_replace(text, f'"?{_NUMBER_MARKER}([^"]+)"?', "$1")
    return F.when(text.contains(_NUMBER_MARKER), without_markers).otherwise(text)


def value_text_if_type(value: ColumnOrName, expected_type: str) -> Column:
    """Return the value as a string if it has the expected JSON type, otherwise null."""
    return F.when(json_type(value) == expected_type, value_text(value))


def to_plain_decimal(number: Column) -> Column:
    """Normalize a numeric string to plain decimal notation, without leading zeros or trailing fractional zeros."""
    integer_part, fraction, exponent = (
        F.regexp_extract(number, r"([0-9]+)\.?([0-9]*)[eE]?(.*)", group)
        for group in (1, 2, 3)
    )
    shift = exponent.try_cast("int")
    point_position = F.length(integer_part) + shift
    padded = F.concat(
        F.repeat(F.lit("0"), 1 - point_position),
        integer_part,
        fraction,
        F.repeat(F.lit("0"), shift),
    )
    unsigned = F.overlay(
        padded, F.lit("."), F.greatest(point_position, F.lit(1)) + 1, 0
    )
    signed = F.concat(
        F.when(number.startswith("-"), "-").otherwise(""),
        F.regexp_replace(unsigned, r"\A0+(?=[0-9])", ""),
    )
    expanded = case_when(
        [
            (exponent == "", number),
            (shift.between(-_MAX_EXPONENT, _MAX_EXPONENT), signed),
        ]
    )
    return F.coalesce(
        F.regexp_replace(expanded, r"\A-(?=[0.]*\z)|\.0*\z|(\.[0-9]*[1-9])0+\z", "$1"),
        number,
    )
