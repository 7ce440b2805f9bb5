"""Derive station metadata from a raw export: version history, entity resolution and municipality matching."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.geo import is_valid_coordinate
from sensorlake.functions.numbers import is_finite
from sensorlake.functions.text import (
    normalize_name,
    deletion_variants,
    normalize_unaccented_name,
)
from sensorlake.functions.times import day_of
from sensorlake.operators.components import connected_components
from sensorlake.operators.grouping import mode_per_group, first_per_group
from sensorlake.operators.screening import with_parsed_timestamp
from sensorlake.operators.skew import lookup_join, force_shuffle_join, salted_join
from sensorlake.schemas import (
    NAME_LENGTH,
    RELATIONAL_SCHEMAS,
    STATION_CODE_LENGTH,
    Model,
)
from sensorlake.sources.scratch import materialize

_POSITION_COLUMNS = ("latitud", "longitud")
_PLACE_COLUMNS = ("departamento", "municipio")


def station_history(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 station history from the most frequent name and position on each reporting day."""
    tracked_cols = ["nombre", *_POSITION_COLUMNS]
    valid_rows = raw.dropna(subset=["codigoestacion", "nombreestacion"]).filter(
        is_finite(F.col("latitud")) & is_finite(F.col("longitud"))
    )
    daily_counts = (
        with_parsed_timestamp(valid_rows)
        .filter(F.col("fecha").isNotNull())
        .groupBy(
            F.col("codigoestacion").alias("estacion_id"),
            day_of(F.col("fecha")).alias("desde"),
            "nombreestacion",
            *_POSITION_COLUMNS,
        )
        .count()
        .withColumn("nombre", normalize_name(F.col("nombreestacion")))
    )
    station_window = Window.partitionBy("estacion_id")
    date_window = station_window.orderBy("desde")
    has_changed = ~F.struct(*tracked_cols).eqNullSafe(
        F.lag(F.struct(*tracked_cols)).over(date_window)
    )
    return (
        mode_per_group(
            daily_counts, ["estacion_id", "desde"], tracked_cols, weight="count"
        )
        .withColumn("changed", has_changed)
        .withColumn("version", F.count_if("changed").over(date_window).cast("int"))
        .groupBy("estacion_id", "version", *tracked_cols)
        .agg(
            F.min("desde").alias("desde"),
            F.lead(F.min("desde"))
            .over(station_window.orderBy("version"))
            .alias("hasta"),
            F.count("*").alias("dias"),
        )
    )


def station_identity_groups(raw: DataFrame) -> DataFrame:
    """Group station codes transitively connected by shared positions; ``grupo`` is the group's smallest code.

    Codes at the same position are linked to the smallest code there rather than pairwise, so the
    number of edges never exceeds the number of distinct (code, position) pairs.
    """
    code_col = "codigoestacion"
    code_positions = materialize(
        raw.filter(F.col(code_col).isNotNull())
        .groupBy(code_col, *_POSITION_COLUMNS)
        .count()
    )
    valid_positions = code_positions.filter(
        is_valid_coordinate(F.col("latitud"), F.col("longitud"))
    )
    min_codes = valid_positions.groupBy(*_POSITION_COLUMNS).agg(
        F.min(code_col).alias("b")
    )
    components = connected_components(
        lookup_join(valid_positions, min_codes, _POSITION_COLUMNS).select(
            F.col(code_col).alias("a"), "b"
        )
    )
    codes = materialize(
        code_positions.groupBy(code_col)
        .agg(F.sum("count").alias("filas"))
        .join(components.withColumnRenamed("node", code_col), code_col, "left")
        .withColumn("component", F.coalesce("component", code_col))
    )
    groups = codes.groupBy("component").agg(
        F.min(code_col).alias("grupo"), F.count("*").alias("codigos")
    )
    return lookup_join(codes, groups, ["component"]).select(
        code_col, "grupo", "codigos", "filas"
    )


def municipality_name_lookup(
    municipalities: DataFrame, provinces: DataFrame
) -> DataFrame:
    """Return each ``municipio_id`` with its municipality and province names, using the raw export's column names."""
    provinces = provinces.withColumnsRenamed(
        {"id": "departamento_id", "nombre": "departamento"}
    )
    return lookup_join(municipalities, provinces, ["departamento_id"]).select(
        F.col("id").alias("municipio_id"),
        "departamento",
        F.col("nombre").alias("municipio"),
    )


def _with_municipality(df: DataFrame, model: Model) -> DataFrame:
    """Match province and municipality case-insensitively, adding the match count (``municipalities``) and lowest id."""
    join_keys = {f"_{name}": F.lower(name) for name in _PLACE_COLUMNS}
    lookup = (
        municipality_name_lookup(model["municipios"], model["departamentos"])
        .withColumns(join_keys)
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("municipalities"),
            F.min("municipio_id").alias("municipio_id"),
        )
    )
    return lookup_join(
        df.withColumns(join_keys),
        lookup,
        list(join_keys),
        "left",
        derived_from=model["municipios"],
    )


def latest_station_states(corrected: DataFrame, model: Model) -> DataFrame:
    """Return the latest valid raw record for each station, in the stations table's schema.

    Station codes with no valid record are also returned, with nulls in all other columns.
    """
    station_records = materialize(
        with_parsed_timestamp(corrected.filter(F.col("codigoestacion").isNotNull()))
        .groupBy(
            F.col("codigoestacion").alias("id"),
            F.col("nombreestacion").alias("nombre"),
            *_PLACE_COLUMNS,
            *_POSITION_COLUMNS,
        )
        .agg(F.max("fecha").alias("fecha"))
    )
    is_valid = (
        (F.length("id") <= STATION_CODE_LENGTH)
        & F.length("nombre").between(1, NAME_LENGTH)
        & is_valid_coordinate(F.col("latitud"), F.col("longitud"))
        & F.col("fecha").isNotNull()
        & (F.col("municipalities") == 1)
    )
    attributes = RELATIONAL_SCHEMAS["estaciones"].names[1:]
    candidates = _with_municipality(station_records, model).select(
        "id",
        *(F.when(is_valid, F.col(name)).alias(name) for name in (*attributes, "fecha")),
    )
    return first_per_group(
        candidates, ["id"], F.desc_nulls_last("fecha"), *attributes
    ).drop("fecha")


def match_unknown_municipalities(
    raw: DataFrame, model: Model, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match each unknown municipality name to the closest known one in the same province, if any.

    Candidates are joined on shared deletion variants (symmetric delete blocking), so a large province costs no
    more per name than a small one.
    """
    name_counts = materialize(
        raw.dropna(subset=_PLACE_COLUMNS)
        .groupBy(*_PLACE_COLUMNS)
        .agg(F.count("*").alias("filas"))
    )
    unknown = (
        _with_municipality(name_counts, model)
        .filter(F.col("municipalities").isNull())
        .select(*name_counts.columns)
    )
    max_name_length = (
        model["municipios"]
        .select(F.max(F.length(normalize_unaccented_name(F.col("nombre")))))
        .scalar()
    )

    def with_blocking_keys(df: DataFrame, normalized_col: str) -> DataFrame:
        return (
            df.withColumn(normalized_col, normalize_unaccented_name(F.col("municipio")))
            .filter(F.length(normalized_col) <= max_name_length + max_edits)
            .withColumn("province", normalize_unaccented_name(F.col("departamento")))
            .withColumn(
                "remnant",
                F.explode(deletion_variants(F.col(normalized_col), max_edits)),
            )
        )

    known = with_blocking_keys(
        municipality_name_lookup(model["municipios"], model["departamentos"]), "stored"
    ).select(
        "province",
        "remnant",
        "stored",
        "municipio_id",
        F.col("municipio").alias("municipio_nombre"),
    )
    candidates = (
        salted_join(
            with_blocking_keys(unknown.select(*_PLACE_COLUMNS), "written"),
            force_shuffle_join(known),
            ["province", "remnant"],
        )
        .select(
            *_PLACE_COLUMNS,
            "municipio_id",
            "municipio_nombre",
            F.levenshtein("written", "stored").alias("distancia"),
        )
        .filter(F.col("distancia") <= max_edits)
    )
    return unknown.join(
        first_per_group(candidates, _PLACE_COLUMNS, "distancia", "municipio_id"),
        list(_PLACE_COLUMNS),
        "left",
    )
