"""The warehouse: a root directory with each table stored at ``<layer>/<name>``.

``raw`` mirrors each day's latest snapshot, ``staging`` is a view that cleans it, ``core`` is the
star schema and ``marts`` holds the reporting tables. ``seeds`` holds the city list, and ``ops``
holds the jobs' operational metadata.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.models import Model
from skyledger.models.staging import stage_observations
from skyledger.session import create_scratch_folder
from skyledger.sources.dataset import Dataset
from skyledger.sources.tables import (
    BatchLog,
    DayPartitionedTable,
    ParquetSource,
    UnpartitionedTable,
)


class Warehouse:
    """The warehouse tables under ``folder``.

    ``raw`` or ``seed`` may point to an externally managed table. Models then read it in place, and
    jobs that write to it can't be used.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        raw: ParquetSource | None = None,
        seed: ParquetSource | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.seed = seed or self.table("seeds/cities", schemas.LISTED_CITY)
        self.city_updates = self.table("seeds/city_updates", schemas.CITY_UPDATE)
        self.city_list = self.table("seeds/city_list", schemas.LISTED_CITY)
        self.raw = raw or self.day_table(
            "raw/weather_observations", schemas.RAW, "partition_date"
        )
        self.dim_location = self.table("core/dim_location", schemas.DIM_LOCATION)
        self.dim_date = self.table("core/dim_date", schemas.DIM_DATE)
        self.fact = self.day_table("core/fct_hourly_weather", schemas.FACT, "date_utc")
        self.anomalies = self.day_table(
            "marts/weather_anomalies", schemas.ANOMALY, "date_utc"
        )
        self.summary = self.day_table(
            "marts/daily_weather_summary", schemas.SUMMARY, "date_utc"
        )
        self.refused_city_files = self.table(
            "ops/refused_city_files", schemas.REJECTED_CITY_FILE
        )
        self.run_reports = self.day_table(
            "ops/run_reports", schemas.RUN_REPORT, "partition_date"
        )
        self.rejected_responses = self.day_table(
            "ops/rejected_responses", schemas.REJECTED_RESPONSE, "partition_date"
        )
        self.refused_snapshots = self.day_table(
            "ops/refused_snapshots", schemas.REJECTED_SNAPSHOT, "partition_date"
        )
        self.check_results = self.table("ops/check_results", schemas.CHECK_RESULT)
        self.gate_violations = self.table("ops/gate_violations", schemas.GATE_VIOLATION)

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        raw: ParquetSource | None = None,
        seed: ParquetSource | None = None,
    ) -> "Warehouse":
        """Create a temporary warehouse that lasts for the lifetime of the Spark application."""
        return cls(spark, create_scratch_folder(spark, "warehouse"), raw, seed)

    @classmethod
    def over(cls, dataset: Dataset) -> "Warehouse":
        """Create a temporary warehouse that reads a dataset's raw table and city list in place."""
        return cls.scratch(dataset.spark, dataset.raw, dataset.cities)

    def table(self, name: str, schema: StructType) -> UnpartitionedTable:
        return UnpartitionedTable(self.spark, f"{self.folder}/{name}", schema)

    def day_table(
        self, name: str, schema: StructType, partition_column: str
    ) -> DayPartitionedTable:
        return DayPartitionedTable(
            self.spark, f"{self.folder}/{name}", schema, partition_column
        )

    def batch_log(
        self, name: str, schema: StructType, partition_column: str | None = None
    ) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/{name}", schema, partition_column)

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse."""
        return f"{self.folder}/ops/checkpoints/{stream_name}"

    def current_list(self) -> ParquetSource:
        """Return the city table with ``list_position``, or the seed until city files are applied."""
        return self.city_list if self.city_list.exists() else self.seed

    def cities(self) -> DataFrame:
        """Return the city list: the seed with inserts and updates from accepted city files."""
        return self.current_list().read().selectExpr(*schemas.CITY.names)

    def staging(self) -> DataFrame:
        """Return the staging view over the current contents of the raw table."""
        return stage_observations(
            self.raw.read_if_present(), self.cities(), in_place=True
        )

    def relations(self) -> dict[tuple[str, str], Callable[[], DataFrame]]:
        """Map each (layer, name) to its reader. Relations that aren't built yet read as empty."""
        return {
            ("seeds", "cities"): self.cities,
            ("raw", "weather_observations"): self.raw.read_if_present,
            ("staging", Model.STAGING): self.staging,
            ("core", Model.DIM_LOCATION): self.dim_location.read_if_present,
            ("core", Model.DIM_DATE): self.dim_date.read_if_present,
            ("core", Model.FACT): self.fact.read_if_present,
            ("marts", Model.ANOMALIES): self.anomalies.read_if_present,
            ("marts", Model.SUMMARY): self.summary.read_if_present,
        }

    def read(self, layer: str, name: str) -> DataFrame:
        """Read a relation by layer and name, such as ``read("core", "dim_date")``."""
        relations = self.relations()
        if (layer, name) not in relations:
            valid_names = ", ".join(map(".".join, relations))
            raise ValueError(
                f"there is no relation {layer}.{name}; choose from {valid_names}"
            )
        return relations[layer, name]()

    def model(self, model: Model) -> DataFrame:
        """Read a model from whichever layer contains it."""
        return next(
            reader for (_, name), reader in self.relations().items() if name == model
        )()

    def publish_view(self, layer: str, name: str) -> DataFrame:
        """Register a relation as the temporary view ``<layer>__<name>``.

        Spark lists a view's files only once, so register it again after a job writes to the table.
        """
        view_name = f"{layer}__{name}"
        self.read(layer, name).createOrReplaceTempView(view_name)
        return self.spark.table(view_name)
