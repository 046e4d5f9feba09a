"""Strict parsing of JSON responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from peakledger.functions.columns import ColumnOrName, evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "problem",
}


def parse_body(body: ColumnOrName, schema: StructType) -> Column:
    """Parse the body into a struct, or return null unless all of it is valid JSON. Fields of the wrong type are null.

    ``from_json`` alone accepts trailing garbage and partially parses malformed input. The body is therefore wrapped in
    an array between two sentinels containing its hash: only a single complete JSON value yields three elements with
    both sentinels in place. A valid body is parsed once. Only one that fails this check is reparsed, to distinguish a
    syntax error from a type mismatch. For duplicate keys, the last value is used.
    """
    digest = F.xxhash64(body).cast("string")
    sentinel = F.concat(F.lit('{"_mark":"'), digest, F.lit('"}'))
    envelope = F.concat(
        F.lit('{"body":['),
        sentinel,
        F.lit(","),
        body,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )

    def parse_envelope(fields: list[StructField]) -> Column:
        element = StructType([*fields, StructField("_mark", StringType())])
        return F.from_json(
            envelope,
            StructType().add("body", ArrayType(element)).add("problem", StringType()),
            _STRICT_JSON_OPTIONS,
        )

    def is_valid_envelope(parsed: Column) -> Column:
        sentinels = parsed["body"]["_mark"]
        sentinels_match = (
            (F.size(sentinels) == 3)
            & (F.get(sentinels, 0) == digest)
            & (F.get(sentinels, 2) == digest)
        )
        return parsed["problem"].isNull() & sentinels_match

    def extract_payload(parsed: Column) -> Column:
        has_valid_syntax = evaluate_once(parse_envelope([]), is_valid_envelope)
        payload = F.get(parsed["body"], 1).dropFields("_mark")
        return F.when(is_valid_envelope(parsed), payload).when(
            has_valid_syntax, _parse_nested_json(body, schema)
        )

    return evaluate_once(parse_envelope(schema.fields), extract_payload)


def _parse_nested_json(text: ColumnOrName, schema: StructType) -> Column:
    """Parse nested values individually, so that a type mismatch in one array element does not null out the others."""
    shallow_schema = StructType(
        [
            StructField(field.name, _struct_to_string_type(field.dataType))
            for field in schema
        ]
    )

    def parse_value(value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, StructType):
            return _parse_nested_json(value, data_type)
        if isinstance(data_type, ArrayType):
            return F.transform(
                value, lambda element: parse_value(element, data_type.elementType)
            )
        return value

    def parse_fields(row: Column) -> Column:
        return F.struct(
            *(
                parse_value(row[field.name], field.dataType).alias(field.name)
                for field in schema
            )
        )

    return evaluate_once(
        F.from_json(text, shallow_schema, _STRICT_JSON_OPTIONS), parse_fields
    )


def _struct_to_string_type(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_struct_to_string_type(data_type.elementType))
    return StringType() if isinstance(data_type, StructType) else data_type
