"""End-to-end pipeline: raw export, relational model, JSON export, documents and time series."""

from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.grouping import union_by_name
from sensorlake.operators.outliers import OutlierConfig
from sensorlake.operators.screening import copies
from sensorlake.plans import exports, migrate, model_catalog, normalize
from sensorlake.plans.ingest import QUARANTINE, STAGING, load_staging
from sensorlake.plans.snapshots import OUTLIERS, OutlierSnapshot
from sensorlake.schemas import Model
from sensorlake.session import run_concurrently
from sensorlake.sources.dataset import Dataset
from sensorlake.sources.files import Folder, fingerprint
from sensorlake.sources.timeseries import TimeSeriesStore
from sensorlake.sources.warehouse import Warehouse

_INPUT_MANIFEST = "entrada.json"
_CSV_EXPORT = f"{STAGING}.csv"


class EndToEndPipeline:
    """Runs all stages for one delivery. Each output directory is tied to a single delivery.

    ``input_dir`` contains the corrections and the raw export, which may also be a directory of CSV files
    named ``datos_provisionales.csv``. Each completed stage writes its row counts to ``etapas/<stage>.json``,
    which also serves as a checkpoint so the stage is skipped on restart. The ``entrada.json`` manifest
    records the input files and parameters, and a run that does not match it is rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None,
        test: OutlierConfig,
        single_line: bool = False,
    ):
        self._spark = spark
        self._input_dir = input_dir
        self._test = test
        self._single_line = single_line
        self._output = Warehouse(spark, output_dir)
        self._finished = Folder(spark, self._output.path("etapas"))
        self.relational = self._output.section("relacional")
        self.documents = self._output.section("documental")

    def run(self) -> TimeSeriesStore:
        """Run all incomplete stages and return the time series store."""
        self._claim_output()
        self._run_once("model", self._build_model)
        run_concurrently(
            self._spark,
            lambda: self._run_once("reports", self._store_reports),
            self._to_documents,
        )
        return migrate.open_time_series(self.documents)

    def stage_counts(self) -> dict[str, dict[str, int]]:
        """Return the row counts per table for each completed stage."""
        checkpoint_files = [
            name for name in self._finished.names() if name.endswith(".json")
        ]
        return {
            name.removesuffix(".json"): self._finished.read_record(name)
            for name in checkpoint_files
        }

    def _claim_output(self) -> None:
        entries = Folder(self._spark, self._input_dir).names()
        paths = [
            f"{self._input_dir}/{name}"
            for name in entries
            if name.partition(".")[0] in (STAGING, "correcciones")
        ]
        manifest = fingerprint(self._spark, paths) | asdict(self._test)
        output = Folder(self._spark, self._output.folder)
        if not output.has(_INPUT_MANIFEST):
            output.create_record(_INPUT_MANIFEST, manifest)
        elif (stored_manifest := output.read_record(_INPUT_MANIFEST)) != manifest:
            raise ValueError(
                f"{self._output.folder} holds the results of another input: {stored_manifest} rather than {manifest}."
            )

    def _run_once(self, name: str, stage: Callable[[], Model]) -> None:
        if not self._finished.has(f"{name}.json"):
            self._finished.create_record(f"{name}.json", _row_counts(stage()))

    def _build_model(self) -> Model:
        dataset = Dataset(self._spark, self._input_dir)
        if Folder(self._spark, self._input_dir).has(_CSV_EXPORT):
            raw = load_staging(
                f"{self._input_dir}/{_CSV_EXPORT}", self._output, self._single_line
            )
        else:
            raw = dataset[STAGING]
        model = normalize.normalize(raw, dataset["correcciones"], self.relational)
        return {STAGING: raw, QUARANTINE: self.relational.read(QUARANTINE), **model}

    def _store_reports(self) -> Model:
        model = normalize.read_model(self.relational)
        views = {
            name: build_view(model) for name, build_view in normalize.VIEWS.items()
        }
        model_catalog.store_views(self.relational)
        return {
            **views,
            OUTLIERS: OutlierSnapshot(self.relational, self._test).catch_up(model),
        }

    def _to_documents(self) -> None:
        self._run_once("export", self._export)
        self._run_once("migration", self._migrate)

    def _export(self) -> Model:
        path = self._output.path("exportacion")
        exports.export_json(self._spark, normalize.read_model(self.relational), path)
        return exports.read_json_lines(self._spark, path)

    def _migrate(self) -> Model:
        exported = exports.read_json_export(
            self._spark, self._output.path("exportacion")
        )
        collections = migrate.migrate_to_documents(
            exported, self.documents, unique_codes=True
        )
        return {
            **collections,
            **{
                name: self.documents.read(name)
                for name in (QUARANTINE, migrate.BREACHES)
            },
        }


def _row_counts(tables: Model) -> dict[str, int]:
    row_weights = union_by_name(
        df.select(F.lit(name).alias("table"), copies(df)) for name, df in tables.items()
    )
    return dict.fromkeys(tables, 0) | dict(
        row_weights.groupBy("table").sum("copias").collect()
    )
