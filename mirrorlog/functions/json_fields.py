"""Strict, typed access to the top-level fields of a JSON object.

Spark's JSON readers are permissive: they ignore trailing text and read the number 7 and the string
"7" into the same column. Validation must distinguish these cases, so each string literal is prefixed with a
one-letter tag before calling `from_json`. An end marker is also appended, which the parser only reaches
if there is no trailing text after the object.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    btrim,
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    regexp_replace,
    when,
)

NAMES = "__names"
TOKENS = "__tokens"

_TAG = "s"
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+"?)'
_END_MARKER = "end"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Column types that are serialised as JSON strings.
_TEXT_TYPES = ("string", "date", "timestamp_ntz")


def parse_tagged(text: Column | str) -> Column:
    """Tag and parse JSON. This is expensive, so store the result in a column and pass that to `object_fields`."""
    tagged = regexp_replace(text, _STRING_LITERAL, f'"{_TAG}$1')
    with_end_marker = concat(lit("["), tagged, lit(f',{{"{_END_MARKER}":0}}]'))
    return from_json(with_end_marker, "array<map<string,string>>", _STRICT)


def object_fields(parsed_col: str) -> dict[str, Column]:
    """Return the `NAMES` and `TOKENS` arrays, which are null unless the input was exactly one JSON object.

    Fields are in reverse order, so looking up a duplicate key returns its last value.
    """
    fields = f"if(map_contains_key(get({parsed_col}, 1), '{_END_MARKER}'), get({parsed_col}, 0), NULL)"
    return {
        NAMES: expr(f"reverse(map_keys({fields}))"),
        TOKENS: expr(f"reverse(map_values({fields}))"),
    }


def get_field_token(name: str) -> Column:
    """Return the tagged value of field `name`, or null if it is missing or null."""
    return get(TOKENS, array_position(NAMES, _TAG + name).cast("int") - 1)


def strip_tag(tagged: str) -> Column:
    return expr(f"substring({tagged}, {len(_TAG) + 1})")


def token_value(token: str, column_type: str) -> Column:
    """Cast a token to `column_type`, returning null for a JSON type mismatch or an out-of-range value.

    Integer types only accept numbers written without a fraction or exponent.
    """
    if column_type in _TEXT_TYPES:
        text = when(col(token).startswith(_TAG), strip_tag(token))
    elif column_type == "boolean":
        text = when(col(token).isin("true", "false"), col(token))
    else:
        # A number that overflows a double is parsed as a quoted "Infinity".
        text = btrim(token, lit('"'))
    return text.try_cast(column_type)


def token_type(token: str) -> Column:
    """Return the token's JSON type: 'string', 'integer', 'number', 'boolean', 'null', 'array' or 'object'."""
    return expr(f"""
        CASE WHEN {token} IS NULL THEN 'null'
             WHEN startswith({token}, '{_TAG}') THEN 'string'
             WHEN startswith({token}, '{{') THEN 'object'
             WHEN startswith({token}, '[') THEN 'array'
             WHEN {token} IN ('true', 'false') THEN 'boolean'
             WHEN btrim({token}, '-0123456789') = '' THEN 'integer'
             ELSE 'number'
        END""")
