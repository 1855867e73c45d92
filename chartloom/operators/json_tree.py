"""Flatten JSON of any shape, depth and size to rows, inside the JVM.

Most documents are parsed and exploded once per nesting level, without a shuffle. Documents that are too deeply
nested, or too large for Spark's parser, fall back to a tokenizer. Both strategies produce the same rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.columns import prevent_inlining, case_when, project
from chartloom.functions.json_tokens import tokenize_json, decode_string_token
from chartloom.functions.json_values import (
    CONTAINER_TYPES,
    extract_brackets,
    max_nesting_depth,
    json_type,
    parse_json_lossless,
    to_plain_decimal,
    value_text,
)
from chartloom.operators.sizing import repartition_for_parallelism
from chartloom.sources.storage import stage

# Maps an array index to the text between the brackets of a JSON path.
PositionLabel = Callable[[Column], Column]

# Each level adds a step to the query plan for all documents, so deeper documents use the tokenizer.
_EXPLODED_LEVELS = 8

# Within that depth, ``parse_json_lossless`` can always parse documents up to this size.
_ALWAYS_PARSE_MAX_BYTES = 50_000


def by_position(position: Column) -> Column:
    """Paths like ``$.insurances[1].seqNo``."""
    return position.cast("string")


def any_position(_position: Column) -> Column:
    """Paths like ``$.insurances[].seqNo``."""
    return F.lit("")


def no_position(_position: Column) -> Column:
    """Give every value inside an array a null path."""
    return F.lit(None).cast("string")


def json_leaves(
    documents: DataFrame,
    keys: Sequence[str],
    json_col: str,
    label: PositionLabel = by_position,
) -> DataFrame:
    """Flatten a column of valid JSON strings to one row per scalar or empty container.

    Returns the ``keys`` with ``jsonpath``, ``jsontype`` and ``leafvalue``, the string value of a non-null scalar.
    Numbers keep their full precision.
    """
    parseable_df, depth, fallback_df = _split_by_parse_strategy(documents, json_col)
    leaves = _explode_to_leaves(parseable_df, keys, json_col, label, depth).select(
        *keys, "jsonpath", "jsontype", "leafvalue"
    )
    if fallback_df is not None:
        leaves = leaves.union(
            flatten_with_tokenizer(fallback_df, keys, json_col, label)
        )
    value = F.col("leafvalue")
    return leaves.withColumn(
        "leafvalue",
        F.when(F.col("jsontype") == "number", to_plain_decimal(value)).otherwise(value),
    )


def json_paths(documents: DataFrame, keys: Sequence[str], json_col: str) -> DataFrame:
    """Return the ``keys``, ``jsonpath`` and ``jsontype`` of every value in a JSON string column, including containers."""
    parseable_df, depth, fallback_df = _split_by_parse_strategy(documents, json_col)
    paths = _explode_to_leaves(
        parseable_df, keys, json_col, any_position, depth
    ).select(*keys, F.inline(_append_self_to_ancestors()))
    if fallback_df is None:
        return paths
    return paths.union(
        flatten_with_tokenizer(
            fallback_df, keys, json_col, any_position, containers=True
        ).drop("leafvalue")
    )


def _split_by_parse_strategy(
    documents: DataFrame, json_col: str
) -> tuple[DataFrame, int, DataFrame | None]:
    """Return the parseable documents, an upper bound on their depth, and those that need the tokenizer (or None)."""
    too_large = (
        F.octet_length(json_col) > _ALWAYS_PARSE_MAX_BYTES
    ) & parse_json_lossless(json_col).isNull()
    bracket_patterns = project(
        documents, outline=extract_brackets(json_col), too_large=too_large
    ).distinct()
    max_depth, any_too_large = bracket_patterns.agg(
        F.max(max_nesting_depth("outline")), F.max("too_large")
    ).first()
    if (max_depth or 0) <= _EXPLODED_LEVELS and not any_too_large:
        return documents, max_depth or 0, None
    needs_tokenizer = too_large | (
        max_nesting_depth(extract_brackets(json_col)) > _EXPLODED_LEVELS
    )
    return (
        documents.filter(~needs_tokenizer),
        min(max_depth, _EXPLODED_LEVELS),
        documents.filter(needs_tokenizer),
    )


def _append_self_to_ancestors() -> Column:
    return F.array_append("_above", F.struct("jsonpath", "jsontype"))


def _step(field_name: Column, position: Column, label: PositionLabel) -> Column:
    return F.coalesce(
        F.concat(F.lit("."), field_name),
        F.concat(F.lit("["), label(position), F.lit("]")),
    )


def _explode_to_leaves(
    documents: DataFrame,
    keys: Sequence[str],
    json_col: str,
    label: PositionLabel,
    depth: int,
) -> DataFrame:
    """Explode containers until only leaves remain, using one explode per nesting level in a single stage.

    Only a container's first child inherits the ancestor list ``_above``, so each container is recorded exactly once.
    """
    no_ancestors = F.array().cast("array<struct<jsonpath:string,jsontype:string>>")
    is_container = F.col("jsontype").isin(*CONTAINER_TYPES)
    is_child = F.isnotnull("pos")
    value = F.col("value")
    path_segment = _step(F.col("key"), F.col("pos"), label)
    path_columns = {
        "jsonpath": F.when(is_child, F.concat("jsonpath", path_segment)).otherwise(
            F.col("jsonpath")
        ),
        "jsontype": F.coalesce(json_type(value), "jsontype"),
        "_above": case_when(
            [
                (~is_child, F.col("_above")),
                (F.col("pos") == 0, _append_self_to_ancestors()),
            ],
            no_ancestors,
        ),
    }
    value_columns = {
        "leafvalue": F.coalesce("leafvalue", F.when(~is_container, value_text(value))),
        "_open": F.when(is_container, value),
    }
    nodes = (
        project(
            repartition_for_parallelism(documents),
            *keys,
            value=prevent_inlining(parse_json_lossless(json_col)),
        )
        .withColumns(
            {
                "jsonpath": F.lit("$"),
                "jsontype": json_type(value),
                "_above": no_ancestors,
            }
        )
        .withColumn("leafvalue", F.lit(None).cast("string"))
        .withColumns(value_columns)
    )
    for _ in range(depth):
        children = documents.sparkSession.tvf.variant_explode_outer(
            F.col("_open").outer()
        )
        nodes = (
            nodes.drop("pos", "key", "value")
            .lateralJoin(children)
            .withColumns(path_columns)
            .withColumns(value_columns)
        )
    return nodes


def flatten_with_tokenizer(
    documents: DataFrame,
    keys: Sequence[str],
    json_col: str,
    label: PositionLabel,
    containers: bool = False,
) -> DataFrame:
    """Flatten valid JSON to its leaves without a parser, keeping numbers as written. ``containers`` adds all containers.

    Tokens are exploded to rows with a running depth, and output values are numbered in document order. A container
    spans a range of those numbers and emits its path segment for each, so the cost scales with the output size.
    """
    documents_with_id = stage(
        project(
            documents,
            keys=F.struct(*keys),
            text=json_col,
            document=F.monotonically_increasing_id(),
        )
    )
    token = F.col("token")
    document_window = Window.partitionBy("document").orderBy("place")
    is_open = token.isin("[", "{")
    is_close = token.isin("]", "}")
    is_field_name = token.endswith(":")
    is_output = (
        ~is_close
        & ~is_field_name
        & (F.lit(containers) | ~is_open | F.lead(is_close).over(document_window))
    )
    tokens = (
        documents_with_id.select(
            "document", F.posexplode(tokenize_json("text")).alias("place", "token")
        )
        .filter(token != ",")
        .withColumn("wanted", is_output.cast("int"))
        .withColumns(
            {
                "depth": F.sum(is_open.cast("int") - is_close.cast("int")).over(
                    document_window
                )
                - is_open.cast("int"),
                "after": F.lag(F.when(is_field_name | is_open, token)).over(
                    document_window
                ),
                "number": F.sum("wanted").over(document_window),
            }
        )
        .filter(~is_field_name)
    )

    # Within one depth, matching brackets are adjacent rows, and so are consecutive elements.
    depth_window = Window.partitionBy("document", "depth").orderBy("place")
    position = F.col("nth") - F.max(F.when(F.col("after") == "[", F.col("nth"))).over(
        depth_window
    )
    field_name = F.when(F.col("after").endswith(":"), decode_string_token("after"))
    type_by_token = F.expr(
        "map('[', 'array', '{', 'object', 'true', 'boolean', 'false', 'boolean', 'null', 'null')"
    )
    inferred_type = case_when(
        [(token.startswith('"'), "string"), (token.rlike("[.eE]"), "number")], "integer"
    )
    leaf_value = case_when(
        [
            (token.startswith('"'), decode_string_token("token")),
            (~is_open & (token != "null"), token),
        ]
    )
    nodes = project(
        tokens.withColumn(
            "last",
            F.when(is_open, F.lead("number").over(depth_window)).otherwise(
                F.col("number")
            ),
        )
        .filter(~is_close)
        .withColumn("nth", F.row_number().over(depth_window)),
        "document depth wanted number last",
        step=F.when(F.col("depth") == 0, "$").otherwise(
            _step(field_name, position, label)
        ),
        jsontype=F.coalesce(F.try_element_at(type_by_token, token), inferred_type),
        leafvalue=leaf_value,
    )
    nodes = stage(nodes)
    spanned_numbers = F.explode(
        F.sequence(F.col("number") + 1 - F.col("wanted"), "last")
    )
    full_path = F.array_join(
        F.sort_array(F.collect_list(F.struct("depth", "step")))["step"], ""
    )
    paths = (
        project(nodes, "document depth step", number=spanned_numbers)
        .groupBy("document", "number")
        .agg(F.when(F.every(F.isnotnull("step")), full_path).alias("jsonpath"))
    )
    result_df = (
        nodes.filter("wanted = 1")
        .join(paths, ["document", "number"])
        .join(documents_with_id.drop("text"), "document")
    )
    return result_df.select("keys.*", "jsonpath", "jsontype", "leafvalue")
