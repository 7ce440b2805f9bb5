"""Synthetic sensor network covering the edge cases the schemas allow. Malformed text is intentional.

The data is skewed: one station has over a third of the readings, many with the same timestamp. Others
are at the poles, on the date line or at invalid coordinates. Values include NaN and infinities, timestamps
have microseconds and fall into DST gaps, and names exercise CSV and JSON quoting and escaping.
"""

import json
import math
import random
from datetime import datetime, timedelta

from sensorlake.queries.series import DEFAULT_STATION
from tests.builders import with_ids, object_id, reading_document

_EDGE_CASE_NAMES = [
    "",
    " x ",
    'a;b,"c"',
    "dos\nlíneas\r\n",
    "\\N",
    "null",
    "fin\\",
    "Faro Viejo",
    "c:\\torre",
    "🌡🌡🌡",
]
_EDGE_CASE_NUMBERS = [
    math.nan,
    math.inf,
    -math.inf,
    -99.9,
    127.0,
    0.0,
    -0.0,
    -50.0,
    100.0,
    1e-7,
    1e9,
]
_EDGE_CASE_RAW_TIMES = [
    "",
    "02/30/2024 01:00:00 PM",
    "02/29/2023 01:00:00 PM",
    "13/01/2024 01:00:00 PM",
    "0/10/2024 01:00:00 PM",
    "03/11/2024 13:05:00 PM",
    "03/11/2024 00:05:00 AM",
    "03/11/2024 01:05:60 AM",
    "03/11/2024 01:05:00 pm",
    " 3/11/2024 01:05:00 PM",
    "03/11/2024 01:05:00 PM\n",
    "2024-03-11 13:05:00",
    "03/11/0024 01:05:00 PM",
    "10/10/1582 01:05:00 PM",
    "12/31/9999 11:59:59 PM",
]
_EDGE_CASE_ISO_TIMES = [
    None,
    "",
    "2024-03-10",
    "2024-03-10Z",
    "2024-03-10-05:00",
    "2024-02-30",
    "0024-03-10",
    "2024-3-10",
    " 2024-03-10",
    "2024-03-10 02:30:00",
    "2024-03-10T02:30",
    "2024-03-10T24:00:00",
    "2024-03-10T02:30:00.",
    "2024-03-10T02:30:00Z\n",
    "2024-03-10T02:30:00.5Z",
    "2024-03-10T02:30:00.123999999999-00:30",
    "2024-12-31T23:59:59.9999-23:59",
    "1969-12-31T23:59:59.9999+05:30",
]
_EDGE_CASE_JSON_VALUES = [
    None,
    True,
    12,
    -50,
    100.01,
    "12",
    "",
    "°",
    "🌡🌡",
    [],
    {},
    {"$oid": "AB" * 12},
    {"$oid": 5},
]
_EDGE_CASE_JSON_VALUES += [
    {"$oid": object_id(1), "x": 1},
    {"$date": "2024-02-30T00:00:00Z"},
    {"$date": "2024-03-10T02:30:00.250Z"},
]
_EDGE_CASE_COORDINATES = [
    (90, 0),
    (90, 77),
    (89.9, -120),
    (-89.95, 10),
    (0, 179.99),
    (0.05, -180),
    (-40, 20),
    (95, 0),
]


def _generate_dimensions(rng: random.Random) -> dict[str, list[tuple]]:
    towns = [
        (3, "PUERTO ÑAME", 5, 2),
        (4, "puerto ñame", 5, 2),
        (9, "PUERTO ÑAME", 6, 3),
        (10, "EL SAUCE", 5, 2),
    ]
    towns += [
        (12, "EL SAUCO", 5, 7),
        (15, " LA LOMA", 6, 7),
        (20, _EDGE_CASE_NAMES[2], 8, 7),
    ]
    coordinates = [
        (2 + rng.random() / 3, -39 + rng.random() / 3) for _ in range(8)
    ] + _EDGE_CASE_COORDINATES
    codes = [
        "0000000007",
        "",
        "é",
        *(f"00{index}" for index in range(len(coordinates) - 3)),
    ]
    return {
        "departamentos": [(5, "Valdoría"), (6, "TREMEZAL"), (8, _EDGE_CASE_NAMES[3])],
        "zonas": [(2, "RÍO TALVÉ"), (3, "Río Talvé"), (7, "LISVARA")],
        "municipios": towns,
        "estaciones": [
            (
                code,
                _EDGE_CASE_NAMES[index % len(_EDGE_CASE_NAMES)],
                towns[(index + 3) % len(towns)][0],
                float(lat),
                float(lon),
            )
            for index, (code, (lat, lon)) in enumerate(zip(codes, coordinates))
        ],
        "sensores": [
            ("0007", "SONDA"),
            ("0412", _EDGE_CASE_NAMES[2]),
            ("z", "GARITA"),
            ("9", ""),
        ],
    }


def _readings(rng: random.Random, stations: list[tuple]) -> list[tuple]:
    rows = []
    for index, (code, *_) in enumerate(stations[:-2] + stations[-1:]):
        for sensor in ["0007", "0412", "z"][: 3 if index == 0 else 1 + index % 2]:
            timestamp = (
                datetime(2024, 2, 20)
                if index < 8
                else datetime(2024, rng.choice([8, 12]), 28)
            )
            value = 10.0 + index
            for _ in range(800 if index == 0 else 260 if index < 8 else 60):
                timestamp += timedelta(
                    minutes=rng.choice(
                        [0, 2, 5, 10, 60, 180, 181, 360] + [1440] * (index > 0)
                    )
                )
                if rng.random() < 0.6:
                    value = round(
                        10 + index + rng.gauss(0, 2) + rng.choice([0] * 20 + [-15, 15]),
                        1,
                    )
                jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, 999_999]))
                rows.append(
                    (
                        code,
                        sensor,
                        (
                            rng.choice(_EDGE_CASE_NUMBERS)
                            if rng.random() < 0.02
                            else value
                        ),
                        "°C",
                        timestamp + jitter,
                    )
                )
    hot_station = stations[0][0]
    rows += [(hot_station, "0007", 11.5, "°C", datetime(2024, 3, 10, 2, 30))] * 700
    rows += [
        (hot_station, "z", 30.0 + day, "", datetime(year, 3, day))
        for year in (2023, 2025)
        for day in (1, 2, 3)
    ]
    return sorted(
        rows,
        key=lambda row: row[-1]
        + timedelta(days=rng.choice([0] * 9 + [rng.random() * 20])),
    )


def _format_export_time(timestamp: datetime, padded: bool) -> str:
    unpadded = f"{timestamp.month}/{timestamp.day}/{timestamp.year} {timestamp.hour % 12 or 12}:{timestamp:%M:%S %p}"
    return f"{timestamp:%m/%d/%Y %I:%M:%S %p}" if padded else unpadded


def _generate_raw_export(
    rng: random.Random, tables: dict[str, list[tuple]], readings: list[tuple]
) -> list[tuple]:
    stations, towns = (
        {row[0]: row[1:] for row in tables[name]}
        for name in ("estaciones", "municipios")
    )
    provinces, zones, sensors = (
        dict(tables[name]) for name in ("departamentos", "zonas", "sensores")
    )
    rows = []
    for code, sensor, value, unit, timestamp in rng.sample(readings, 1_500):
        name, town_id, lat, lon = stations[code]
        town, province_id, zone_id = towns[town_id]
        raw_timestamp = _format_export_time(
            timestamp + timedelta(days=rng.choice([0, 0, 40])), rng.random() < 0.7
        )
        row = [
            code,
            sensor,
            raw_timestamp,
            value,
            name,
            provinces[province_id],
            town,
            zones[zone_id],
            lat,
            lon,
        ]
        row += [sensors[sensor], unit]
        for col_index in rng.sample(range(len(row)), rng.choice([0, 0, 1, 2])):
            original = row[col_index]
            if col_index == 2:
                row[col_index] = rng.choice([None, *_EDGE_CASE_RAW_TIMES])
            elif isinstance(original, float):
                row[col_index] = rng.choice([None, *_EDGE_CASE_NUMBERS])
            else:
                row[col_index] = rng.choice(
                    [
                        None,
                        "",
                        original.lower(),
                        f" {original} ",
                        original[1:],
                        f"{original}xy",
                        original * 40,
                    ]
                )
        rows += [tuple(row)] * rng.choice([1, 1, 2])
    hot_key_fields = (
        "0000000007",
        "0007",
        "3/10/2024 2:30:00 AM",
        11.5,
        "faro",
        "VALDORÍA",
        "EL SAUCO",
        "LISVARA",
    )
    return rows + [(*hot_key_fields, 2.0, -39.0, "SONDA", "°C")] * 1_000


def _generate_incoming_documents(rng: random.Random) -> list[tuple]:
    fields = [
        "_id",
        "valor",
        "unidad_medida",
        "fecha",
        "estacion_id",
        "nombre",
        "latitud",
        "longitud",
        "zona_id",
    ]
    location_fields = {
        "nombre": "RÍO",
        "latitud": -90,
        "longitud": 1.8e2,
        "zona_id": "",
        "departamento_id": "x",
    }
    collections = ["observaciones"] * 5 + [
        "estaciones",
        "municipios",
        "zonas",
        "departamentos",
        "sensores",
        "otra",
    ]
    rows = [("observaciones", reading_document(7))] * 200
    for _ in range(500):
        overrides = {
            field: rng.choice(_EDGE_CASE_JSON_VALUES)
            for field in rng.sample(fields, rng.choice([0, 1, 3]))
        }
        text = reading_document(
            rng.randrange(150), **{**location_fields, "municipio_id": "m", **overrides}
        )
        with_missing_fields = json.dumps(
            {
                key: value
                for key, value in json.loads(text).items()
                if rng.random() < 0.9
            }
        )
        edge_case_payloads = [
            None,
            "",
            "null",
            "{}",
            text[:-1],
            f"{text} x",
            f"{text},{text}",
            f"[{text}]",
            f"\n{text} ",
        ]
        rows.append(
            (
                rng.choice(collections),
                rng.choice(
                    [text] * 25 + [with_missing_fields] * 5 + edge_case_payloads
                ),
            )
        )
    incoming_rows = with_ids(rows)
    rng.shuffle(incoming_rows)
    return incoming_rows


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for all twelve input tables, keyed by table name."""
    rng = random.Random(seed)

    def inject_nulls(*values: object) -> tuple:
        return tuple(None if rng.random() < 0.05 else value for value in values)

    tables = _generate_dimensions(rng)
    readings = _readings(rng, tables["estaciones"])
    station_ids = {
        row[0]: object_id(index) if index else DEFAULT_STATION
        for index, row in enumerate(tables["estaciones"])
    }
    imported_readings = [
        (
            *inject_nulls(
                rng.randrange(400), rng.choice([code, code, "?"]), sensor, value, unit
            ),
            rng.choice(_EDGE_CASE_ISO_TIMES),
        )
        for code, sensor, value, unit, _ in rng.sample(readings, 500)
    ]
    return {
        **tables,
        "observaciones": [(row_id * 3, *row) for row_id, *row in with_ids(readings)],
        "datos_provisionales": _generate_raw_export(rng, tables, readings),
        "correcciones": [
            (30, "FARO%", "Faro Nuevo", 2.5, -39.5),
            (10, "DOS_L%", "faro intermedio", 2.4, -39.4),
            (20, "C:\\T_RRE", "TORRE", 2.3, -39.3),
            (40, "A.B%", "NUNCA", 0.0, 0.0),
        ],
        "observaciones_doc": imported_readings
        + [(1, "0000000007", "0007", 11.5, "°C", "2024-03-10T02:30:00Z")] * 260,
        "estaciones_doc": [
            (station_ids[code], *inject_nulls(name, object_id(town_id), lat, lon))
            for code, name, town_id, lat, lon in tables["estaciones"][:-3]
        ],
        "mediciones": [
            (
                object_id(row_id),
                *inject_nulls(station_ids[code], sensor, value, unit),
                timestamp,
            )
            for row_id, code, sensor, value, unit, timestamp in with_ids(
                rng.sample(readings, 3_000)
            )
        ],
        "documentos_entrantes": _generate_incoming_documents(rng),
    }
