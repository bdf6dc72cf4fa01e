"""Crash-safe partition replacement that loses no data if a write fails or is interrupted.

New partitions are written to a staging folder, and a single rename marks them all as *pending*.
Each is then swapped in with two more renames: one archives the old partition and one moves the new
one into place. Between those two, readers fall back to the pending location. The next write
completes any interrupted swap.

No data is deleted. Replaced partitions are archived under ``replaced/<UTC time>`` and can be
restored until the warehouse owner expires them.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from skyledger.sources.files import FileStore


class PartitionSwapper:
    """Replaces partitions of ``target``, staging them in ``swap_root`` on the same file system."""

    def __init__(self, files: FileStore, target: str, swap_root: str):
        self._files = files
        self._target = target
        self._home = swap_root
        self.pending = f"{swap_root}/pending"

    def stranded(self) -> list[str]:
        """List the partitions that an interrupted swap left in ``pending`` but not in ``target``."""
        pending_names = self._files.names(self.pending)
        return [
            name
            for name in pending_names
            if not self._files.exists(f"{self._target}/{name}")
        ]

    @contextmanager
    def replacing(self) -> Iterator[str]:
        """Yield a staging path for new partitions, and swap them in if the block succeeds.

        An empty partition folder archives the existing partition without replacing it.
        """
        self.finish()
        with self._files.work_folder(f"{self._home}/unfinished") as staging_folder:
            yield f"{staging_folder}/new"
            self._files.move(f"{staging_folder}/new", self.pending)
        self.finish()

    def finish(self) -> None:
        """Swap in any pending partitions, archiving the ones they replace."""
        files = self._files
        if not files.exists(self.pending):
            return
        archive_folder = (
            f"{self._home}/replaced/{datetime.now(UTC):%Y-%m-%dT%H-%M-%S.%fZ}"
        )
        for name in files.names(self.pending):
            pending_path = f"{self.pending}/{name}"
            target_path = f"{self._target}/{name}"
            if files.exists(target_path):
                files.move(target_path, f"{archive_folder}/{name}")
            if files.any_name(pending_path):
                files.move(pending_path, target_path)
        files.move(self.pending, f"{archive_folder}/_finished")
