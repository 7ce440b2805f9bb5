"""Idempotent merges of a new raw delivery into existing tables."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.text import normalize_name
from sensorlake.functions.times import day_of, month_of
from sensorlake.operators import screening
from sensorlake.operators.arrivals import filter_new_records
from sensorlake.operators.corrections import apply_corrections
from sensorlake.operators.dimensions import PLACE_COLUMNS
from sensorlake.operators.grouping import mode_per_group, union_by_name
from sensorlake.operators.integrity import (
    Length,
    Required,
    violates_any_rule,
    find_duplicate_keys,
)
from sensorlake.operators.model_growth import last_id
from sensorlake.operators.ordered import assign_sequential_ids
from sensorlake.operators.prefilter import sparse_lookup
from sensorlake.operators.readings import (
    summary_merge_aggregates,
    plausible,
    summarise,
    summary_mean,
)
from sensorlake.operators.skew import lookup_join
from sensorlake.operators.stations import (
    latest_station_states,
    municipality_name_lookup,
)
from sensorlake.operators.validation import MIN_NAME_LENGTH
from sensorlake.plans.ingest import QUARANTINE
from sensorlake.plans.model_tables import (
    READINGS,
    DraftModel,
    last_reading_id,
    assign_reading_ids,
    publish_model,
)
from sensorlake.schemas import COLUMN_COMMENTS, NAME_LENGTH, RELATIONAL_SCHEMAS, Model
from sensorlake.session import run_concurrently, is_broadcastable
from sensorlake.sources.catalog import with_comments
from sensorlake.sources.scratch import materialize, spill_to_parquet
from sensorlake.sources.warehouse import Warehouse

PLACE_TABLES = ("departamentos", "zonas", "municipios")
SHARED_POSITIONS = "posiciones_compartidas"
UNUSABLE_CODES = "codigos_sin_fila_util"
DAILY_SUMMARIES = "resumen_diario"
SUMMARISED_READINGS = "lecturas_resumidas"


def _flag_unknown_codes(
    raw: DataFrame, code_col: str, dimension: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true where a non-null ``code_col`` is not in the dimension. Matched rows are not shuffled."""
    known_codes = dimension.select(F.col("id").alias(code_col))
    if is_broadcastable(known_codes):
        return lookup_join(
            raw, known_codes.withColumn(flag_col, F.lit(False)), [code_col], "left"
        ).fillna(True, flag_col)
    flags = (
        raw.select(code_col)
        .distinct()
        .join(known_codes.withColumn(flag_col, F.lit(False)), code_col, "left")
        .fillna(True, flag_col)
    )
    code_counts = flags.withColumn(
        "holders", F.count("*").over(Window.partitionBy(code_col))
    )
    return sparse_lookup(
        raw,
        spill_to_parquet(
            code_counts.filter(F.col(flag_col) | (F.col("holders") > 1)).drop("holders")
        ),
        [code_col],
        "left",
    )


def _screen_against_dimensions(raw: DataFrame, parents: Model) -> DataFrame:
    """Apply `screening.screen` and also reject rows that reference an unknown station or sensor."""
    for code_col, table in (
        ("codigoestacion", "estaciones"),
        ("codigosensor", "sensores"),
    ):
        raw = _flag_unknown_codes(raw, code_col, parents[table], f"not_in_{table}")
    unknown_station = F.when(F.col("not_in_estaciones"), "estacion_desconocida")
    unknown_sensor = F.when(F.col("not_in_sensores"), "sensor_desconocido")
    return screening.screen(raw).withColumn(
        "motivo", F.coalesce("motivo", unknown_station, unknown_sensor)
    )


def find_new_readings(offered: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the readings not yet stored, with ids after the current maximum. ``offered`` must be deduplicated."""
    table = warehouse.table(READINGS)
    return assign_reading_ids(
        materialize(filter_new_records(offered, table.read())),
        last_reading_id(table) + 1,
    )


def merge_readings(
    raw: DataFrame, parents: Model, warehouse: Warehouse, delivery_name: str
) -> DataFrame:
    """Append a delivery's new readings to ``observaciones`` and return the full table.

    Invalid rows and rows with an unknown station or sensor are quarantined in ``cuarentena/<delivery_name>``.
    The append is atomic. Existing readings are scanned only for the dates in the delivery.
    """
    screened = _screen_against_dimensions(raw, parents)
    candidates, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(screening.distinct_readings(screened)),
        lambda: warehouse.table(f"{QUARANTINE}/{delivery_name}").replace(
            screening.rejected(screened)
        ),
    )
    draft = DraftModel(warehouse, extend=True).write(
        {READINGS: find_new_readings(candidates, warehouse)}
    )
    return draft.publish()[READINGS]


def _id_lookup_by_name(places: DataFrame, column: str, key: str) -> DataFrame:
    """Build a lookup from each normalized name (``column``) to its smallest id (``key``)."""
    return places.groupBy(normalize_name(F.col("nombre")).alias(column)).agg(
        F.min("id").alias(key)
    )


def _append_with_ids(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    return stored.unionByName(
        assign_sequential_ids(new_rows, new_rows.columns, first=last_id(stored) + 1)
    )


def _append_new_names(
    stored: DataFrame, spellings: DataFrame, column: str
) -> DataFrame:
    new_names = (
        spellings.select(column)
        .distinct()
        .join(_id_lookup_by_name(stored, column, "id"), column, "left_anti")
    )
    return _append_with_ids(stored, new_names.toDF("nombre"))


def merge_places(raw: DataFrame, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Insert a delivery's new provinces, zones and municipalities, and return the three dimension tables.

    Names are trimmed and upper-cased for matching, and new names are stored in that form. A new
    municipality is assigned the most frequent zone among its rows.
    """
    provinces, zones, municipalities = map(warehouse.read, PLACE_TABLES)
    rules = [
        rule
        for name in PLACE_COLUMNS
        for rule in (Required(name), Length(name, MIN_NAME_LENGTH, NAME_LENGTH))
    ]
    name_counts = materialize(
        raw.groupBy(*(F.trim(name).alias(name) for name in PLACE_COLUMNS))
        .count()
        .filter(~violates_any_rule(rules))
        .withColumns({name: normalize_name(F.col(name)) for name in PLACE_COLUMNS})
    )
    key_cols = ["municipio", "departamento"]
    existing = municipality_name_lookup(municipalities, provinces).withColumns(
        {name: normalize_name(F.col(name)) for name in key_cols}
    )
    provinces, zones = run_concurrently(
        warehouse.spark,
        partial(_append_new_names, provinces, name_counts, "departamento"),
        partial(_append_new_names, zones, name_counts, "zonahidrografica"),
    )
    new_rows = mode_per_group(
        name_counts, key_cols, ["zonahidrografica"], weight="count"
    ).join(existing, key_cols, "left_anti")
    new_rows = lookup_join(
        new_rows,
        _id_lookup_by_name(provinces, "departamento", "departamento_id"),
        ["departamento"],
    )
    new_rows = lookup_join(
        new_rows,
        _id_lookup_by_name(zones, "zonahidrografica", "zona_id"),
        ["zonahidrografica"],
    )
    municipalities = _append_with_ids(
        municipalities,
        new_rows.select(
            F.col("municipio").alias("nombre"), "departamento_id", "zona_id"
        ),
    )
    return publish_model(
        dict(zip(PLACE_TABLES, (provinces, zones, municipalities))), warehouse
    )


def upsert_stations(
    raw: DataFrame, corrections: DataFrame, places: Model, warehouse: Warehouse
) -> DataFrame:
    """Upsert a delivery's stations into ``estaciones`` and return each station with its merge action (``accion``).

    Stations that share coordinates after the upsert are listed in ``posiciones_compartidas``. Station
    codes with no valid row in the delivery are listed in ``codigos_sin_fila_util``.
    """
    attributes = RELATIONAL_SCHEMAS["estaciones"].names[1:]
    coord_cols = ["latitud", "longitud"]
    updates = materialize(
        latest_station_states(apply_corrections(raw, corrections), places)
    )
    is_valid = F.col("nombre").isNotNull()
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(old != new, "updated")
        .otherwise("unchanged")
    )
    stations = materialize(
        warehouse.read("estaciones")
        .select("id", F.struct(*attributes).alias("old"))
        .join(
            updates.filter(is_valid).select("id", F.struct(*attributes).alias("new")),
            "id",
            "full",
        )
        .select(
            "id",
            *(F.coalesce(new, old)[name].alias(name) for name in attributes),
            action.alias("accion"),
        )
    )
    warehouse.replace_all(
        {
            "estaciones": with_comments(stations.drop("accion"), COLUMN_COMMENTS),
            SHARED_POSITIONS: lookup_join(
                stations.select("id", *coord_cols),
                find_duplicate_keys(stations, coord_cols),
                coord_cols,
            ),
            UNUSABLE_CODES: updates.filter(~is_valid).select("id"),
        }
    )
    return stations


def _daily_summaries(readings: DataFrame, are_new: bool) -> DataFrame:
    summaries = summarise(plausible(readings), dia=day_of(F.col("fecha")))
    return summaries.withColumns(
        {"nuevas": F.col("lecturas") * int(are_new), "mes": month_of(F.col("dia"))}
    )


def merge_daily_summaries(
    readings: DataFrame, raw: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Merge a delivery into the stored station-day summaries of ``readings`` and return all summaries.

    The first run aggregates ``readings``, which must not change in later runs. New readings are recorded
    in ``lecturas_resumidas`` with a batch id to prevent double counting. The summary table tracks the
    last batch it includes, so a run interrupted between the two writes is completed by
    the next run.
    """
    summaries = warehouse.table(DAILY_SUMMARIES, partition_by="mes")
    ledger = warehouse.table(SUMMARISED_READINGS)
    batch_id = ledger.version().last_batch + 1

    def init_summaries() -> None:
        if not summaries.exists():
            summaries.replace(
                summaries.gather(_daily_summaries(readings, are_new=False))
            )

    def record_new_readings() -> None:
        candidates = materialize(
            plausible(screening.distinct_readings(screening.screen(raw)))
        )
        existing = union_by_name(
            [plausible(readings), ledger.read_or_empty(like=candidates)]
        )
        ledger.append(
            filter_new_records(candidates, existing).withColumn(
                "lote", F.lit(batch_id)
            ),
            batch_id,
        )

    run_concurrently(warehouse.spark, init_summaries, record_new_readings)

    pending = ledger.read().filter(F.col("lote") > summaries.version().last_batch)
    new_summaries = _daily_summaries(pending, are_new=True)
    affected_months = summaries.partitions_of(new_summaries)
    merged = (
        summaries.read_partitions(affected_months, like=new_summaries)
        .unionByName(new_summaries)
        .groupBy("estacion_id", "dia", "mes")
        .agg(*summary_merge_aggregates(), F.sum("nuevas").alias("nuevas"))
    )
    summaries.rewrite(summaries.gather(merged), affected_months, batch_id)
    mean = summary_mean().alias("promedio")
    return summaries.read().select(
        "estacion_id", "dia", "lecturas", mean, "minimo", "maximo", "nuevas"
    )
