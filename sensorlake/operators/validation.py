"""Schema validation for the six document collections, for both typed documents and raw JSON."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.documents import READERS, parse_json_object, type_name
from sensorlake.functions.evaluation import let, evaluate_once
from sensorlake.operators.grouping import union_by_name
from sensorlake.operators.integrity import (
    Length,
    Range,
    Required,
    Rule,
    violates_any_rule,
    failing_columns,
)
from sensorlake.operators.skew import (
    repartition_for_aggregation,
    lookup_join,
    repartition_small_input,
)
from sensorlake.schemas import (
    LATITUDE_RANGE,
    LONGITUDE_RANGE,
    PARENT_TABLES,
    RELATIONAL_SCHEMAS,
    TEMPERATURE_RANGE,
    Model,
)
from sensorlake.sources.scratch import materialize

# A document requires an `_id` and the columns of its relational table. Additional fields are allowed.
FIELDS = {
    name: ("_id", *schema.names[1:]) for name, schema in RELATIONAL_SCHEMAS.items()
}

ALLOWED_TYPES = {
    "_id": ("objectId",),
    "nombre": ("string",),
    "latitud": ("number",),
    "longitud": ("number",),
    "valor": ("number",),
    "unidad_medida": ("string",),
    "fecha": ("date",),
    **{field: ("objectId", "string") for field in PARENT_TABLES},
}

MIN_NAME_LENGTH = 3
MIN_UNIT_LENGTH = 2

_BOUNDS = (
    Length("nombre", shortest=MIN_NAME_LENGTH),
    Length("unidad_medida", shortest=MIN_UNIT_LENGTH),
    Range("latitud", *LATITUDE_RANGE),
    Range("longitud", *LONGITUDE_RANGE),
    Range("valor", *TEMPERATURE_RANGE),
)

ACCEPTED = "accepted"
MALFORMED = "malformed"
INVALID = "invalid"
DUPLICATE_ID = "duplicate_id"


def get_validation_rules(collection: str) -> list[Rule]:
    """Return the validation rules for a collection's typed documents."""
    fields = FIELDS[collection]
    return [
        *map(Required, fields),
        *(rule for rule in _BOUNDS if rule.column in fields),
    ]


def validator_breaches(collections: Model) -> DataFrame:
    """Return ``coleccion``, ``_id`` and the failing fields (``campos``) of stored documents that fail validation."""
    return union_by_name(
        documents.filter(violates_any_rule(get_validation_rules(name))).select(
            F.lit(name).alias("coleccion"),
            "_id",
            failing_columns(get_validation_rules(name)).alias("campos"),
        )
        for name, documents in collections.items()
    )


def _collection_fields(collections: Collection[str]) -> list[str]:
    return list(dict.fromkeys(field for name in collections for field in FIELDS[name]))


def _parse_documents(incoming: DataFrame, collections: Collection[str]) -> DataFrame:
    """Parse each document into ``_object``, a map of its collection's fields to variants. Other fields are ignored."""

    def parse_fields(collection: str) -> Column:
        def to_map(parsed: Column) -> Column:
            entries = (
                part
                for field in FIELDS[collection]
                for part in (F.lit(field), parsed[field])
            )
            return F.when(parsed.isNotNull(), F.create_map(*entries))

        return let(parse_json_object(F.col("documento"), FIELDS[collection]), to_map)

    documents = repartition_small_input(incoming, "entrega_id").filter(
        F.col("coleccion").isin(*collections)
    )
    return documents.select(
        "*", evaluate_once(_object=_by_collection(collections, parse_fields))
    )


def _by_collection(
    collections: Collection[str], build_expr: Callable[[str], Column]
) -> Column:
    return F.coalesce(
        *(F.when(F.col("coleccion") == name, build_expr(name)) for name in collections)
    )


def find_mistyped_fields(incoming: DataFrame) -> DataFrame:
    """Return one row per top-level field that is present but has a type its collection does not allow."""

    def build_field_array(collection: str) -> Column:
        entries = [
            (F.lit(field), F.col("_object")[field]) for field in FIELDS[collection]
        ]
        return F.array(
            *(
                F.struct(name.alias("campo"), value.alias("value"))
                for name, value in entries
            )
        )

    allowed_pairs = [
        f"{field}:{dtype}"
        for field, dtypes in ALLOWED_TYPES.items()
        for dtype in dtypes
    ]
    return (
        _parse_documents(incoming, FIELDS)
        .select(
            "entrega_id",
            "coleccion",
            F.inline(_by_collection(FIELDS, build_field_array)),
        )
        .select(
            "entrega_id",
            "coleccion",
            "campo",
            evaluate_once(tipo=type_name(F.col("value"))),
        )
        .filter(~F.concat("campo", F.lit(":"), "tipo").isin(allowed_pairs))
    )


def validate(
    incoming: DataFrame, collections: Collection[str] = tuple(FIELDS)
) -> DataFrame:
    """Validate each incoming document for the given collections, independently of other documents.

    Adds the document's fields as typed columns, ``resultado`` (accepted, malformed or invalid) and, for
    invalid documents, the failing fields in ``campos``. A field of the wrong type is read as null, so it
    fails validation like a missing field.
    """
    typed_cols = {
        field: F.coalesce(
            *(READERS[dtype](F.col("_object")[field]) for dtype in ALLOWED_TYPES[field])
        )
        for field in _collection_fields(collections)
    }
    failures_expr = _by_collection(
        collections, lambda name: failing_columns(get_validation_rules(name))
    )
    failures = F.col("campos")
    return (
        _parse_documents(incoming, collections)
        .select(
            *incoming.columns,
            evaluate_once(_well_formed=F.col("_object").isNotNull(), **typed_cols),
        )
        .select(
            *incoming.columns,
            *typed_cols,
            evaluate_once(campos=F.when(F.col("_well_formed"), failures_expr)),
        )
        .withColumn(
            "resultado",
            F.when(failures.isNull(), MALFORMED)
            .when(failures != "", INVALID)
            .otherwise(ACCEPTED),
        )
        .withColumn("campos", F.when(failures != "", failures))
    )


def reject_duplicate_ids(validated: DataFrame, existing: DataFrame) -> DataFrame:
    """Reject accepted documents whose ``_id`` is already used by another document in the same collection.

    An ``existing`` document takes precedence; otherwise the earliest arrival is kept. ``existing`` only
    needs to contain the stored documents that match an incoming id.
    """
    key_cols = ["coleccion", "_id"]
    is_accepted = F.col("resultado") == ACCEPTED
    existing_ids = existing.select(*key_cols, F.col("entrega_id").alias("_stored"))
    all_ids = union_by_name(
        [validated.filter(is_accepted).select(*key_cols, "entrega_id"), existing_ids]
    )
    duplicate_ids = materialize(
        repartition_for_aggregation(
            all_ids, key_cols, sized_like=validated.filter(is_accepted)
        )
        .groupBy(*key_cols)
        .agg(
            F.coalesce(F.min("_stored"), F.min("entrega_id")).alias("_owner"),
            F.count("*").alias("_claims"),
        )
        .filter(F.col("_claims") > 1)
    )
    is_duplicate = is_accepted & (F.col("entrega_id") != F.col("_owner"))
    return (
        lookup_join(validated, duplicate_ids, key_cols, "left")
        .withColumn(
            "resultado",
            F.when(is_duplicate, DUPLICATE_ID).otherwise(F.col("resultado")),
        )
        .select(*validated.columns)
    )
