"""Strict JSON parsing with Spark's built-in parser.

On its own, ``from_json`` ignores trailing content after the first value and reformats an unquoted
``12345678.90`` as ``1.23456789E7``. This module works around both issues without leaving the JVM:

* The text is wrapped in an array whose second element is a sentinel, the hash of that text. The
  sentinel is parsed as the second element only if the text was exactly one complete value.
* The few objects in which a requested field may hold such a number are parsed again, with their
  floats rewritten as marker-prefixed strings to preserve the original formatting.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from staylens.functions.columns import any_of, let_bind, evaluate_once
from staylens.schema import struct_of

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_fault",
}

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_BEFORE_FLOAT_PATTERN = rf'\G((?:"{_STRING_BODY_PATTERN}"|[^"\d-]++|-?\d++(?![.eE]))*+)'
_FLOAT_PATTERN = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*[,}\]])"

# Matches the start of a parsed float, a float that overflows a double, or an array or object that may contain one.
_MAYBE_REFORMATTED_PATTERN = r'\A(?:-?\d+\.|["\[{])'

# Matches an array or an unquoted float, except typical amounts such as 80.0 or 1234.56, which round-trip unchanged.
_NONCANONICAL_FLOAT_PATTERN = (
    r'"\s*:\s*(?:\[|-?(?!\d{1,7}\.(?:0|\d?[1-9])[,}])\d+[.eE])'
)

# A Unicode noncharacter: reserved for internal use and not intended for text interchange.
_NUMBER_MARKER = "\ufdd0"
_MARKED_NUMBER_PATTERN = (
    rf'"{_NUMBER_MARKER}([-+.eE\d]+)"|\A{_NUMBER_MARKER}(?=[-+.eE\d]+\z)'
)


def decode_utf8(payload: Column) -> Column:
    """Decode a binary payload to a string; null if it is not valid UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def is_valid_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value of any type. Never returns null."""
    values = F.from_json(
        F.concat(F.lit("["), text, F.lit(","), _seal(text), F.lit("]")),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.get(values, 1).eqNullSafe(_seal(text))


def with_json_object(
    df: DataFrame, col_name: str, text: Column, schema: StructType
) -> DataFrame:
    """Parse ``text`` into the struct column ``col_name``, which is null unless ``text`` is exactly one JSON object.

    ``schema`` fields must be strings or maps of strings. Values of other types are returned as JSON text, and the
    last value wins for duplicate keys.
    """
    source = F.col("_json_text")
    parsed = F.col("_json_parsed")
    element_schema = StructType([*schema, StructField("_seal", StringType())])
    envelope = F.concat(
        F.lit('{"values":['), source, F.lit(',{"_seal":"'), _seal(source), F.lit('"}]}')
    )
    envelope_schema = struct_of(values=ArrayType(element_schema), _fault=StringType())
    record = F.get(parsed["values"], 0)
    sentinel = F.get(parsed["values"], 1)["_seal"]
    # The corrupt record column is set both for type mismatches, which are acceptable, and for malformed JSON.
    is_valid = (sentinel == _seal(source)) & (
        parsed["_fault"].isNull() | is_valid_json(source)
    )
    needs_reparse = _may_be_reformatted(record, schema) & source.rlike(
        _NONCANONICAL_FLOAT_PATTERN
    )
    exact_record = F.when(
        needs_reparse, _parse_preserving_number_format(source, element_schema)
    ).otherwise(record)
    return (
        df.withColumn("_json_text", text)
        .withColumn(
            "_json_parsed", F.from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS)
        )
        .withColumn(col_name, F.when(is_valid, exact_record))
        .select(*df.columns, evaluate_once(F.col(col_name)).alias(col_name))
    )


def is_string_field(json_text: Column, key: str) -> Column:
    """Check whether the value of ``key`` in a JSON object is a string."""
    return (
        F.schema_of_variant(
            F.from_json(json_text, f"`{key}` variant", _STRICT_JSON_OPTIONS)[key]
        )
        == "STRING"
    )


def deduplicate_map_keys(parsed_map: Column) -> Column:
    """Deduplicate the keys of a parsed JSON map, keeping the last value for each key."""
    keys = F.map_keys(parsed_map)
    last_entries = F.filter(
        F.map_entries(parsed_map),
        lambda entry, index: ~F.array_contains(
            F.slice(keys, index + 2, F.size(keys)), entry["key"]
        ),
    )
    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(has_duplicates, F.map_from_entries(last_entries)).otherwise(
        parsed_map
    )


def explode_field_types(df: DataFrame, json_text: Column) -> DataFrame:
    """Explode a well-formed JSON object into one row per top-level key, adding ``field_name`` and ``value_kind``."""
    # Prefix every string with "s" so that the first character of a value identifies its JSON type.
    tagged = F.regexp_replace(json_text, rf'"({_STRING_BODY_PATTERN})"', '"s$1"')
    first_char = F.substring("_value", 1, 1)
    json_type = (
        F.when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return (
        df.withColumn(
            "_tagged",
            evaluate_once(
                F.from_json(tagged, "map<string,string>", _STRICT_JSON_OPTIONS)
            ),
        )
        .select(
            *df.columns,
            F.explode(deduplicate_map_keys(F.col("_tagged"))).alias("_key", "_value"),
        )
        .select(
            *df.columns,
            F.substr(F.col("_key"), F.lit(2)).alias("field_name"),
            json_type.alias("value_kind"),
        )
    )


def _seal(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _may_be_reformatted(parsed: Column, schema: StructType) -> Column:
    def may_hold_float(value: Column) -> Column:
        return value.rlike(_MAYBE_REFORMATTED_PATTERN)

    return any_of(
        (
            F.exists(F.map_values(parsed[field.name]), may_hold_float)
            if _is_map(field)
            else may_hold_float(parsed[field.name])
        )
        for field in schema
    )


def _parse_preserving_number_format(json_text: Column, schema: StructType) -> Column:
    def strip_markers(value: Column) -> Column:
        return F.regexp_replace(value, _MARKED_NUMBER_PATTERN, "$1")

    def strip_struct_markers(parsed: Column) -> Column:
        values = (
            (
                F.transform_values(
                    parsed[field.name], lambda _, value: strip_markers(value)
                )
                if _is_map(field)
                else strip_markers(parsed[field.name])
            )
            for field in schema
        )
        return F.struct(
            *(value.alias(name) for name, value in zip(schema.names, values))
        )

    marked = F.regexp_replace(
        json_text, _BEFORE_FLOAT_PATTERN + _FLOAT_PATTERN, f'$1"{_NUMBER_MARKER}$2"'
    )
    return let_bind(
        F.from_json(marked, schema, _STRICT_JSON_OPTIONS), strip_struct_markers
    )


def _is_map(field: StructField) -> bool:
    return isinstance(field.dataType, MapType)
