"""Parsing of schemaless JSON documents that encode ids as ``{"$oid": ...}`` and dates as ``{"$date": ...}``.

The ``as_*`` functions return a variant's value if it has the expected type, and null otherwise. They
never coerce types: a quoted number is treated as a string.
"""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.functions.evaluation import let
from sensorlake.functions.times import ISO_CLOCK, ISO_DATE

_ID_DIGITS = 24
_OBJECT_ID = rf"\A[0-9a-f]{{{_ID_DIGITS}}}\z"
_DATE = rf"\A{ISO_DATE}T{ISO_CLOCK}(\.\d{{3}})?Z\z"
_NUMERIC_TYPES = r"\A(BIGINT|DECIMAL|DOUBLE)"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def document_id(collection: str, key: Column) -> Column:
    """Return a deterministic, opaque 24-digit hex id derived from the collection and key."""
    return F.sha2(F.concat(F.lit(f"{collection}:"), key.cast("string")), 256).substr(
        1, _ID_DIGITS
    )


def parse_json_object(text: Column, fields: Iterable[str]) -> Column:
    """Parse the given top-level fields as variants. Return null unless the text is exactly one JSON object.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is parsed as
    the first element of an array whose second element must be a random sentinel.
    """
    sentinel = f"mark_{uuid4().hex}"
    fields_ddl = ", ".join(f"`{field}` variant" for field in fields)
    envelope = F.from_json(
        F.concat(F.lit(f'{{"{sentinel}":['), text, F.lit(f',{{"{sentinel}":true}}]}}')),
        f"{sentinel} array<struct<{fields_ddl}, {sentinel} boolean>>, broken string",
        _STRICT_JSON,
    )

    def extract_object(parsed: Column) -> Column:
        is_valid = parsed["broken"].isNull() & F.get(parsed[sentinel], 1)[sentinel]
        return F.when(is_valid, F.get(parsed[sentinel], 0))

    return let(envelope, extract_object)


def _extract_tagged_string(value: Column, tag: str, pattern: str) -> Column:
    text = F.try_variant_get(value, f"$['{tag}']", "string")
    return F.when(
        (F.schema_of_variant(value) == f"OBJECT<`{tag}`: STRING>")
        & text.rlike(pattern),
        text,
    )


def as_object_id(value: Column) -> Column:
    """Extract the hex string from an ``$oid`` object."""
    return _extract_tagged_string(value, "$oid", _OBJECT_ID)


def as_date(value: Column) -> Column:
    """Extract the UTC timestamp from a ``$date`` object, or null if the date is invalid."""
    return _extract_tagged_string(value, "$date", _DATE).try_cast("timestamp_ntz")


def as_string(value: Column) -> Column:
    """Extract the decoded value of a JSON string."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_number(value: Column) -> Column:
    """Extract a JSON number as a double."""
    return F.when(
        F.schema_of_variant(value).rlike(_NUMERIC_TYPES), value.try_cast("double")
    )


# Reader function for each type that a validator can require.
READERS = {
    "objectId": as_object_id,
    "date": as_date,
    "string": as_string,
    "number": as_number,
}


def type_name(value: Column) -> Column:
    """Return the type name (objectId, date, string, number, bool, null, array or object), or SQL NULL if missing."""
    schema = F.schema_of_variant(value)
    return (
        F.when(schema == "STRING", "string")
        .when(schema.rlike(_NUMERIC_TYPES), "number")
        .when(schema == "BOOLEAN", "bool")
        .when(schema == "VOID", "null")
        .when(schema.startswith("ARRAY"), "array")
        .when(as_object_id(value).isNotNull(), "objectId")
        .when(as_date(value).isNotNull(), "date")
        .when(schema.isNotNull(), "object")
    )
