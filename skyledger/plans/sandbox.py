"""Run jobs on exported tables in isolation from a live warehouse."""

from datetime import date

from pyspark.sql import DataFrame

from skyledger.models.staging import stage_observations
from skyledger.plans.bootstrap import apply_city_files, bootstrap
from skyledger.plans.build import build_dimensions
from skyledger.plans.marts import build_marts
from skyledger.session import run_concurrently, create_scratch_folder
from skyledger.sources.city_list import write_city_list
from skyledger.sources.dataset import Dataset
from skyledger.sources.landing import LandingZone
from skyledger.sources.warehouse import Warehouse


class Sandbox:
    """An empty landing zone and warehouse in scratch space, for running jobs on a dataset.

    The warehouse reads the dataset's city list in place, unless ``blank`` is set.
    """

    def __init__(self, data: Dataset, blank: bool = False):
        self.data = data
        self.landing = LandingZone(
            data.spark, create_scratch_folder(data.spark, "landing")
        )
        self.warehouse = Warehouse.scratch(
            data.spark, seed=None if blank else data.cities
        )

    def job_inputs(self) -> tuple[LandingZone, Warehouse, DataFrame, DataFrame]:
        """Return the leading arguments of an ingestion job: landing, warehouse, responses, runs."""
        return (
            self.landing,
            self.warehouse,
            self.data.responses.read(),
            self.data.runs.read(),
        )

    def load_landing(self) -> None:
        self.landing.land(self.data.landed.read())

    def load_raw(self) -> None:
        self.warehouse.raw.overwrite(self.data.raw.read(), by_day=True)

    def load_fact(self) -> None:
        staged_df = stage_observations(
            self.data.raw.read(), self.data.cities.read(), in_place=True
        )
        self.warehouse.fact.overwrite(staged_df, by_day=True)

    def load_models(self, today: date) -> None:
        """Build the fact table, both dimensions and both marts from the raw rows."""
        run_concurrently(
            self.data.spark,
            self.load_fact,
            lambda: build_dimensions(self.warehouse, today),
        )
        build_marts(self.warehouse)

    def load_everything(self, today: date) -> None:
        """Populate the landing zone and every warehouse table."""
        loaders = (lambda: self.load_models(today), self.load_raw, self.load_landing)
        run_concurrently(self.data.spark, *loaders)


def build_extended_warehouse(data: Dataset, today: date) -> Warehouse:
    """Bootstrap a scratch warehouse from a dataset's cities and apply its city files."""
    folder = create_scratch_folder(data.spark, "bootstrap")
    write_city_list(data.cities.read(), f"{folder}/cities.csv")
    warehouse = bootstrap(
        data.spark, f"{folder}/cities.csv", f"{folder}/warehouse", today
    )
    apply_city_files(warehouse, data.city_files.read())
    return warehouse
