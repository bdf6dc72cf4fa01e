"""Warehouse recovery. Snapshots are the source of truth, so tables can be rebuilt from them."""

from datetime import date

from pyspark.sql import DataFrame

from skyledger.plans.bootstrap import store_seed
from skyledger.plans.build import ModelResult, build_and_check
from skyledger.plans.fact import merge_window
from skyledger.plans.marts import build_marts
from skyledger.plans.raw import rebuild_raw
from skyledger.quality.layers import compare_fingerprints, fingerprints
from skyledger.session import materialize
from skyledger.sources.landing import LandingZone
from skyledger.sources.warehouse import Warehouse


def recover_warehouse(
    landing: LandingZone, warehouse: Warehouse, cities_df: DataFrame, today: date
) -> list[ModelResult]:
    """Restore every layer from the snapshots and the city list. Failed checks only warn."""
    store_seed(warehouse, cities_df)
    rebuild_raw(landing, warehouse)
    return build_and_check(warehouse, today, "warn")


def verify_rerun(landing: LandingZone, warehouse: Warehouse) -> DataFrame:
    """Check idempotency: reload every landed day in place and compare tables before and after."""

    def compute_fingerprints() -> DataFrame:
        tables = {
            "raw": warehouse.raw.read(),
            "fact": warehouse.fact.read(),
            "anomalies": warehouse.anomalies.read(),
            "summary": warehouse.summary.read(),
        }
        return materialize(fingerprints(tables), "fingerprints")

    before_df = compute_fingerprints()
    rebuild_raw(landing, warehouse)
    merge_window(warehouse)
    build_marts(warehouse)
    return compare_fingerprints(before_df, compute_fingerprints())
