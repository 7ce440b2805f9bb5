"""Tests that split file reads match single-task reads. All records are synthetic, some deliberately malformed."""

import csv
import json
import random

import pytest
from pyspark.errors import StreamingQueryException

from sensorlake.plans import ingest
from sensorlake.queries import arrivals
from sensorlake.schemas import EXPORTED_SCHEMAS, RAW_EXPORT_SCHEMA, RELATIONAL_SCHEMAS
from sensorlake.sources.csv_files import read_csv, read_model_csv, write_csv
from sensorlake.sources.json_files import read_json_arrays
from tests.builders import time_at, raw_row, reading, table
from tests.comparison import assert_rows, collect_rows

VALID_LINE = ",".join(map(str, raw_row()))
NAMES = [
    "RÍO",
    '"',
    'a "b", c',
    "dos\nlíneas",
    '\n"\n',
    "}]\\",
    '\\"},{',
    f"x\n{VALID_LINE}\ny",
    "larga,\n" * 900,
]


@pytest.fixture
def split_at(configure):
    return lambda size: configure(
        {
            "spark.sql.files.maxPartitionBytes": size,
            "spark.sql.files.openCostInBytes": "1",
        }
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_quoted_csv_is_split_across_tasks(
    warehouse, tmp_path, split_at, configure, quoting
):
    rng, inbox = random.Random(1), tmp_path / "inbox"
    rows = [
        raw_row(nombreestacion=rng.choice(NAMES), municipio=rng.choice(NAMES[:-1]))
        for _ in range(80)
    ]
    inbox.mkdir()
    for name, file_rows in (
        ("large [1].csv", rows[:50]),
        ("large 2.csv", rows[50:]),
        ("small.csv", [raw_row()]),
    ):
        with open(inbox / name, "w", encoding="utf-8", newline="") as file:
            csv.writer(file, quoting=quoting, lineterminator="\n").writerows(
                [RAW_EXPORT_SCHEMA.names, *file_rows]
            )
    with open(inbox / "large 2.csv", "a", encoding="utf-8") as file:
        unescaped_quote = VALID_LINE.replace("ALFA", 'AL"FA')
        unclosed_quote = VALID_LINE.replace("ALFA", '"ALFA')
        file.write(
            "\n".join(
                [unescaped_quote, "", f"{VALID_LINE},x", unclosed_quote, VALID_LINE]
            )
        )
    expected = [*rows, raw_row(), raw_row(nombreestacion='AL"FA'), raw_row()]

    unsplit_warehouse = warehouse.section("whole")
    split_warehouse = warehouse.section("split")
    assert_rows(ingest.load_staging(str(inbox), unsplit_warehouse), expected)
    split_at("3k")
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    for _ in range(2):
        assert_rows(ingest.load_staging(str(inbox), split_warehouse), expected)
    assert len(split_warehouse.read(ingest.STAGING).inputFiles()) > 8
    assert_rows(
        ingest.read_corrupt_records(split_warehouse).drop("archivo"),
        [(f"{VALID_LINE},x",), (unclosed_quote,)],
    )


def test_split_csv_accepts_crlf_and_validates_header(warehouse, tmp_path, split_at):
    split_at("1k")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "first.csv").write_text(
        "\r\n".join([",".join(RAW_EXPORT_SCHEMA.names), *[VALID_LINE] * 40, ""]),
        "utf-8-sig",
    )
    assert_rows(ingest.load_staging(str(inbox), warehouse), [raw_row()] * 40)
    (inbox / "second.csv").write_text("\n".join([VALID_LINE] * 40), "utf-8")
    with pytest.raises(Exception, match="header does not conform"):
        ingest.load_staging(str(inbox), warehouse)


def test_stream_splits_large_file_and_resumes_after_failure(
    spark, warehouse, tmp_path, split_at, measure, stop_before_publishing
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def write_input_file(name, values):
        rows = [
            raw_row(valorobservado=float(value), nombreestacion=NAMES[value % 8])
            for value in values
        ]
        with open(inbox / name, "w", encoding="utf-8", newline="") as file:
            csv.writer(file, lineterminator="\n").writerows(
                [RAW_EXPORT_SCHEMA.names, *rows, ["too", "short"]]
            )

    split_at("8k")
    write_input_file("first.csv", range(600))
    with measure() as metrics, stop_before_publishing(
        "lecturas", 1, StreamingQueryException
    ):
        arrivals.follow_export(spark, str(inbox), warehouse.folder)
    assert metrics.most_rows_read < 200

    write_input_file("second.csv", range(595, 605))
    assert_rows(
        arrivals.follow_export(spark, str(inbox), warehouse.folder),
        [reading(time_at(), n) for n in range(605)],
    )
    assert_rows(
        warehouse.read(ingest.QUARANTINE).select("motivo", "registro"),
        [("ilegible", "too,short")] * 2,
    )


@pytest.mark.parametrize("separator", [";", "\t", "||"])
def test_split_csv_round_trip_preserves_rows_and_types(
    spark, tmp_path, split_at, separator
):
    texts = [*NAMES, f'a{separator}"\nb', "|", " padded ", None]
    export_dir = str(tmp_path / "export")
    rows = [
        (
            n,
            texts[n % 13],
            "0042",
            n / 7 if n % 5 else None,
            texts[n % 8],
            time_at(hours=n),
        )
        for n in range(120)
    ]
    write_csv(
        table(spark, "observaciones", rows).coalesce(1),
        export_dir,
        separator,
        rows_per_file=118,
    )

    split_at("3k")
    split_df = read_csv(
        spark, export_dir, RELATIONAL_SCHEMAS["observaciones"], separator
    )
    assert split_df.dtypes == table(spark, "observaciones", []).dtypes
    assert_rows(split_df, rows)
    assert len(set(collect_rows(split_df.selectExpr("spark_partition_id()")))) > 4


@pytest.mark.parametrize(
    ("header", "last", "error"),
    [
        ("nombre;id", "9;x", "does not conform"),
        ("id;nombre", "x;x", "MALFORMED"),
        ("id;nombre", "9;x;x", "MALFORMED"),
    ],
)
def test_split_model_csv_rejects_wrong_header_and_malformed_rows(
    spark, tmp_path, split_at, header, last, error
):
    split_at("1k")
    (tmp_path / "zonas.csv").write_text(
        "\n".join([header, *['7;"dos\nlíneas"'] * 200, last]), "utf-8"
    )
    with pytest.raises(Exception, match=error):
        read_model_csv(
            spark, str(tmp_path / "zonas.csv"), RELATIONAL_SCHEMAS["zonas"]
        ).select("nombre").collect()


def test_json_array_is_split_across_tasks_regardless_of_formatting(
    spark, tmp_path, split_at
):
    nested_field = {"lista": [{"a": "}"}, [{}], "\\"], "b": {}}
    documents = [
        {
            "codigo": f"{n:04d}",
            "x": nested_field if n % 3 else None,
            "nombre": NAMES[n % 9],
        }
        for n in range(30)
    ]
    (tmp_path / "pretty.json").write_text(
        f"\n{json.dumps(documents, indent=2)}\n\n", "utf-8-sig"
    )
    (tmp_path / "one_line.json").write_text(
        json.dumps(documents, ensure_ascii=False), "utf-8"
    )
    (tmp_path / "empty.json").write_text(f"[{' ' * 7_000}]")
    (tmp_path / "small.json").write_text('[{"codigo": ""}]')
    expected = [
        (document["codigo"], document["nombre"]) for document in documents
    ] * 2 + [("", None)]

    split_at("20k")
    assert_rows(
        read_json_arrays(spark, str(tmp_path), EXPORTED_SCHEMAS["sensores"]), expected
    )
    split_at("3k")
    split_df = read_json_arrays(spark, str(tmp_path), EXPORTED_SCHEMAS["sensores"])
    assert_rows(split_df, expected)
    assert len(set(collect_rows(split_df.selectExpr("spark_partition_id()")))) > 4


@pytest.mark.parametrize(
    "text",
    [
        "[{},{}] x",
        "[{}]\n[{}]",
        "{}\n{}\n{}\n",
        "[{}, null]",
        "[{} {},{}]",
        '[{},{"codigo": "x"}]',
        '[{},{"a": "}]',
    ],
)
def test_split_json_requires_single_valid_array(spark, tmp_path, split_at, text):
    split_at("4")
    (tmp_path / "zonas.json").write_text(text)
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING|Not one array"):
        read_json_arrays(spark, str(tmp_path), EXPORTED_SCHEMAS["zonas"]).collect()
