"""Tokenizer-based handling of valid JSON that exceeds the limits of Spark's parser.

Spark's parser fails at 1,000 nesting levels, 1,000-character numbers, 50,000-character keys and 20-million-character
strings. These expressions have no such limits. They operate on one row at a time, so they also support streaming, and
their cost is dominated by sorting the tokens. All patterns are possessive, so Java matches them without recursion.

The expressions are built as SQL strings because the Column API would need hundreds of calls into the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shorter input cannot reach any of the parser's limits.
MIN_LENGTH_OVER_PARSER_LIMIT = 1000

# Limits for ``truncate_json``: nesting depth, key length, and length of any other token.
_KEPT_LEVELS = 100
_KEPT_NAME = 20_000
_KEPT_VALUE = 5_000_000

# RFC 8259 tokens. A key token includes its trailing colon.
_WHITESPACE_PATTERN = r"[ \t\n\r]*+"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER_PATTERN = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?+[0-9]++)?+"
_TOKEN_PATTERN = rf"{_WHITESPACE_PATTERN}({_STRING_PATTERN}(?:{_WHITESPACE_PATTERN}:)?+|{_NUMBER_PATTERN}|true|false|null|[\[\]{{}},])"

# JSON grammar over token types sorted by depth: n is a key, v a scalar and c a container placeholder.
_LEVEL_ORDER_PATTERN = (
    r"\A[vc](?:\[(?:[vc](?:,[vc])*+)?+\]|\{(?:n[vc](?:,n[vc])*+)?+\})*+\z"
)

# Matches a string chunk of up to a million characters without splitting an escape sequence or escaped surrogate pair.
_STRING_CHUNK_PATTERN = (
    r"(?:[^\\]{1,1000}+|\\u[dD][89abAB]..\\u[dD][c-fC-F]..|\\u....|\\.){1,1000}+"
)


def _let(body: str, /, **bindings: str) -> str:
    """Evaluate each binding once, in order, for use in ``body``. Spark would otherwise recompute it per element."""
    for name, expression in reversed(bindings.items()):
        body = f"transform(array({expression}), {name} -> {body})[0]"
    return body


def _prefix_counts_sql(chars_sql: str, pattern: str) -> str:
    """Build SQL that counts the matches before each character, in linear time unlike a fold that appends to an array."""
    return f"flatten(transform(split({chars_sql}, r'{pattern}'), (run, count) -> array_repeat(count, length(run) + 1)))"


def _tokenize_sql(json_col: str) -> str:
    return rf"regexp_extract_all({json_col}, r'\G{_TOKEN_PATTERN}', 1)"


def _token_types_sql(tokens_sql: str) -> str:
    type_sql = "CASE WHEN t = '' THEN 'c' WHEN endswith(t, ':') THEN 'n' WHEN contains('[]{},', t) THEN t ELSE 'v' END"
    return f"array_join(transform({tokens_sql}, t -> {type_sql}), '')"


def _with_depths_sql(json_col: str, body: str) -> str:
    """Build SQL that evaluates ``body`` with ``tokens`` and ``levels``, each token's nesting depth, in scope.

    Brackets have the same depth as their contents. An empty placeholder token before each container represents it
    at the parent's depth.
    """
    tokens_sql = f"flatten(transform({_tokenize_sql(json_col)}, t -> if(t IN ('[', '{{'), array('', t), array(t))))"
    open_counts = _prefix_counts_sql("kinds", "c")
    close_counts = _prefix_counts_sql("kinds", r"[\]}]")
    return _let(
        body,
        tokens=tokens_sql,
        kinds=_token_types_sql("tokens"),
        levels=f"zip_with({open_counts}, {close_counts}, (a, b) -> a - b)",
    )


def _decode_string_sql(token_col: str) -> str:
    unquoted_sql = f"""regexp_extract({token_col}, r'(?s)"(.*)"', 1)"""
    chunks_sql = f"regexp_extract_all({unquoted_sql}, r'{_STRING_CHUNK_PATTERN}', 0)"
    unescaped_sql = f"""array_join(transform({chunks_sql}, piece -> string(parse_json('"' || piece || '"'))), '')"""
    return f"if(contains({token_col}, chr(92)), {unescaped_sql}, {unquoted_sql})"


def tokenize_json(json_col: str) -> Column:
    """Split a column of valid JSON into tokens: brackets, commas, raw scalars, and keys with their colon."""
    return F.expr(_tokenize_sql(json_col))


def decode_string_token(token_col: str) -> Column:
    """Unquote and unescape a column of string or key tokens."""
    return F.expr(_decode_string_sql(token_col))


def top_level_keys(json_col: str) -> Column:
    """Return the top-level keys, or null unless the input is exactly one JSON value with no duplicate keys.

    Sorting by depth makes each container's tokens contiguous, so a single regular expression can validate them all.
    """
    sort_keys_sql = (
        "transform(tokens, (t, at) -> shiftleft(bigint(levels[at]), 32) + at)"
    )
    qualified_keys_sql = f"transform(sorted, (t, at) -> if(endswith(t, ':'), objects[at] || ':' || {_decode_string_sql('t')}, NULL))"
    root_keys_sql = "transform(filter(names, name -> tokens[1] = '{' AND startswith(name, '1:')), name -> substr(name, 3))"
    keys_if_unique_sql = _let(
        f"if(size(array_distinct(names)) = size(names), {root_keys_sql}, NULL)",
        objects=_prefix_counts_sql("outline", r"\{"),
        names=f"filter({qualified_keys_sql}, name -> name IS NOT NULL)",
    )
    validated_sql = _let(
        f"if(outline RLIKE r'{_LEVEL_ORDER_PATTERN}', {keys_if_unique_sql}, NULL)",
        sorted=f"transform(sort_array({sort_keys_sql}), key -> tokens[int(key & {0xFFFFFFFF})])",
        outline=_token_types_sql("sorted"),
    )
    return F.expr(
        rf"if({json_col} RLIKE r'\A(?:{_TOKEN_PATTERN})++{_WHITESPACE_PATTERN}\z', {_with_depths_sql(json_col, validated_sql)}, NULL)"
    )


def truncate_json(json_col: str) -> Column:
    """Truncate valid JSON to fit the parser's limits, so that fields near the root can still be read.

    Containers nested more than 100 levels deep are emptied. An oversized key or string becomes a prefix plus a hash
    of the full value, so distinct values stay distinct; an oversized number keeps its type and leading digits.
    """

    def truncate_string_sql(max_length: int, suffix: str) -> str:
        quoted_sql = f"to_json(array(left(whole, {max_length}) || if(length(whole) > {max_length}, sha2(whole, 256), '')))"
        return _let(
            f"btrim({quoted_sql}, '[]') || '{suffix}'", whole=_decode_string_sql("t")
        )

    truncated_token_sql = f"""CASE
        WHEN levels[at] - int(t IN ('[', ']', '{{', '}}')) > {_KEPT_LEVELS} THEN ''
        WHEN endswith(t, ':') THEN if(length(t) > {_KEPT_NAME}, {truncate_string_sql(_KEPT_NAME, ":")}, t)
        WHEN length(t) <= {_KEPT_VALUE} THEN t
        WHEN startswith(t, '"') THEN {truncate_string_sql(_KEPT_VALUE, "")}
        ELSE regexp_replace(t, '([0-9]{{{_KEPT_NAME}}})[0-9]++', '$1') END"""
    return F.expr(
        _with_depths_sql(
            json_col,
            f"array_join(transform(tokens, (t, at) -> {truncated_token_sql}), '')",
        )
    )
