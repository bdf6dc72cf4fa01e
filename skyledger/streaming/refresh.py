"""Refresh all warehouse layers when new snapshots arrive in the landing zone."""

from pyspark.sql import DataFrame

from skyledger import schemas
from skyledger.plans.marts import restate_days
from skyledger.plans.raw import get_latest_valid_snapshots
from skyledger.sources.landing import (
    LandingZone,
    Snapshot,
    scanned_snapshot_path,
    count_rows_by_snapshot,
)
from skyledger.sources.tables import ParquetSource
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.feeds import BYTES_PER_BATCH, run_available_now, watch


def refresh_from_landing_zone(
    landing: LandingZone, warehouse: Warehouse, bytes_per_batch: int = BYTES_PER_BATCH
) -> None:
    """Restate each day that has received a new snapshot since the last call.

    The stream is used only to detect new snapshots. A day's latest snapshot is read in full, so
    any of its files that arrive in later micro-batches have no effect. Older snapshots and those
    rejected during ingestion are ignored.
    """
    restated_snapshots: set[Snapshot] = set()

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        new_snapshots = count_rows_by_snapshot(batch_df).keys() - restated_snapshots
        latest_by_day = get_latest_valid_snapshots(
            landing, warehouse, {snapshot.day for snapshot in new_snapshots}
        )
        pending_snapshots = new_snapshots.intersection(latest_by_day.values())
        restate_days(
            landing, warehouse, [snapshot.day for snapshot in pending_snapshots]
        )
        restated_snapshots.update(pending_snapshots)

    landed_stream = watch(
        ParquetSource(landing.spark, landing.pattern, schemas.RAW),
        bytes_per_batch,
        nested=True,
    )
    snapshot_stream = landed_stream.select("partition_date", scanned_snapshot_path())
    run_available_now(snapshot_stream, process_batch, warehouse.checkpoint("refresh"))
