"""DuckDB CTEs and SQL expressions shared across queries."""

# Parses the timestamp of a raw row.
RAW_TIMESTAMP_EXPR = r"""
CASE WHEN regexp_full_match(fechaobservacion, '\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M')
     THEN try_strptime(fechaobservacion, '%m/%d/%Y %I:%M:%S %p') END"""

# Requires WITH RECURSIVE. Applies the correction rules to each row sequentially.
CORRECTED_CTE = """
rules AS (SELECT *, row_number() OVER (ORDER BY orden) AS step FROM correcciones),
correcting AS (
    SELECT *, 0 AS reglas_aplicadas, 0::BIGINT AS step FROM datos_provisionales
    UNION ALL
    SELECT c.* REPLACE (
        coalesce(r.nombre, c.nombreestacion) AS nombreestacion,
        coalesce(r.latitud, c.latitud) AS latitud,
        coalesce(r.longitud, c.longitud) AS longitud,
        c.reglas_aplicadas + (r.step IS NOT NULL)::INT AS reglas_aplicadas,
        c.step + 1 AS step)
    FROM correcting c LEFT JOIN rules r ON r.step = c.step + 1 AND upper(c.nombreestacion) LIKE r.patron
    WHERE c.step < (SELECT count(*) FROM rules)),
corrected AS (SELECT * EXCLUDE (step) FROM correcting WHERE step = (SELECT count(*) FROM rules))"""

# Requires WITH RECURSIVE. Corrected rows that pass validation on all twelve columns.
ACCEPTED_CTE = f"""{CORRECTED_CTE},
accepted AS (
    SELECT *, {RAW_TIMESTAMP_EXPR} AS fecha FROM corrected
    WHERE fecha IS NOT NULL AND isfinite(valorobservado) AND isfinite(latitud) AND isfinite(longitud)
      AND length(codigoestacion) <= 10 AND length(codigosensor) <= 4 AND length(unidadmedida) <= 4
      AND length(nombreestacion) <= 100 AND length(departamento) <= 100 AND length(municipio) <= 100
      AND length(zonahidrografica) <= 100 AND length(descripcionsensor) <= 100)"""

# Deduplicated readings from raw rows that pass validation on the five reading columns.
LOADABLE_CTE = f"""
loadable AS (
    SELECT DISTINCT codigoestacion AS estacion_id, codigosensor AS sensor_id, valorobservado AS valor,
           unidadmedida AS unidad_medida, {RAW_TIMESTAMP_EXPR} AS fecha
    FROM datos_provisionales
    WHERE fecha IS NOT NULL AND isfinite(valorobservado)
      AND length(codigoestacion) <= 10 AND length(codigosensor) <= 4 AND length(unidadmedida) <= 4)"""

# Imported readings with their ISO 8601 strings parsed to UTC timestamps.
PARSED_DATES_CTE = r"""
pieces AS (
    SELECT * RENAME (fecha AS fecha_texto), regexp_extract(fecha,
        '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(\.\d+)?'
            || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
        ['date', 'clock', 'fraction', 'sign', 'hours', 'minutes']) AS p
    FROM observaciones_doc),
dated AS (
    SELECT * EXCLUDE (p), try_cast(trim(p.date || ' ' || p.clock || p.fraction[:4]) AS TIMESTAMP)
        - to_minutes(if(p.sign = '-', -1, 1) * (('0' || p.hours)::INT * 60 + ('0' || p.minutes)::INT)) AS fecha
    FROM pieces)"""

PLAUSIBLE_CTE = (
    "plausible AS (SELECT * FROM observaciones WHERE valor BETWEEN -50 AND 100)"
)

STATION_DAYS_CTE = f"""{PLAUSIBLE_CTE},
station_days AS (SELECT estacion_id, fecha::DATE AS dia, avg(valor) AS promedio FROM plausible GROUP BY ALL)"""

LOCATIONS_CTE = """
locations AS (
    SELECT e.id AS estacion_id, e.nombre AS estacion_nombre, m.id AS municipio_id, m.nombre AS municipio_nombre,
           z.id AS zona_id, z.nombre AS zona_nombre, d.id AS departamento_id, d.nombre AS departamento_nombre
    FROM estaciones e JOIN municipios m ON m.id = e.municipio_id
    JOIN zonas z ON z.id = m.zona_id JOIN departamentos d ON d.id = m.departamento_id)"""


def judged(cte_name: str = "judged", source: str = "observaciones") -> str:
    """Build CTEs that flag outliers among finite ``source`` readings using 2024 stats per station and month of year."""
    return f"""
{cte_name}_stats AS (
    SELECT estacion_id, month(fecha)::INT AS mes, avg(valor) AS promedio,
           stddev_samp(valor) AS desviacion_estandar, min(valor) AS minimo, max(valor) AS maximo,
           quantile_cont(valor, 0.25) AS q1, quantile_cont(valor, 0.75) AS q3
    FROM {source} WHERE isfinite(valor) AND year(fecha) = 2024 GROUP BY ALL),
{cte_name} AS (
    SELECT *, 2.5 * q1 - 1.5 * q3 AS lower_fence, 2.5 * q3 - 1.5 * q1 AS upper_fence,
           if(lower_fence - valor > 1e-9, 'Outlier bajo',
              if(valor - upper_fence > 1e-9, 'Outlier alto', NULL)) AS side,
           if(minimo < maximo, abs(valor - promedio) / desviacion_estandar, NULL) AS z_score,
           coalesce(side, if(z_score - 3 > 1e-9, 'Normal', NULL)) AS verdict
    FROM (SELECT *, month(fecha)::INT AS mes FROM {source} WHERE isfinite(valor))
    JOIN {cte_name}_stats USING (estacion_id, mes))"""


def round_half_up_sql(expr: str, scale: int) -> str:
    """Build SQL that rounds to 9 decimal places, then half away from zero to ``scale``, in decimal arithmetic."""
    return f"round(({expr})::DECIMAL(38, 9), {scale})::DOUBLE"


def round_half_even_sql(expr: str) -> str:
    """Build SQL that rounds to 9 decimal places, then to 2 using half-even rounding."""
    return f"round_even((({expr})::DECIMAL(30, 9) * 100)::DOUBLE, 0) / 100"


def document_id_sql(collection: str, key: str) -> str:
    """Build SQL that derives a document id by hashing the collection name and key."""
    return f"sha256('{collection}:' || {key})[:24]"
