"""File stream progress, stored in numbered Spark checkpoints. The latest checkpoint is the active one."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidebook.sources.files import Location


@dataclass(frozen=True)
class CheckpointProgress:
    """Reads a single-source stream's progress from Spark's checkpoint logs, one JSON Lines file per batch."""

    folder: Location

    @property
    def renewals(self) -> int:
        """The sequence number of the active checkpoint."""
        return max(_get_latest_batch_id(self.folder), 0)

    @property
    def checkpoint(self) -> Location:
        """The active checkpoint directory."""
        return self.folder / str(self.renewals)

    def renew(self) -> None:
        """Switch to a new, empty checkpoint. The old one is left for its owner to delete."""
        (self.folder / str(self.renewals + 1)).make_folder()

    def planned(self) -> int:
        """Return the ID of the latest batch planned in the file source log, or -1 if there is none."""
        return _get_latest_batch_id(self.checkpoint / "sources" / "0")

    def committed(self) -> int:
        """Return the file source log offset of the latest committed batch, or -1 if there is none."""
        batch_id = _get_latest_batch_id(self.checkpoint / "commits")
        if batch_id < 0:
            return batch_id
        return json.loads(
            (self.checkpoint / "offsets" / str(batch_id)).read_text().splitlines()[-1]
        )["logOffset"]

    def watermark(self, batch_id: int) -> int:
        """Return a started batch's watermark in epoch milliseconds. Events after it are not late in that batch."""
        _, metadata, *_ = (
            (self.checkpoint / "offsets" / str(batch_id)).read_text().splitlines()
        )
        return json.loads(metadata)["batchWatermarkMs"]

    def files(self, spark: SparkSession) -> DataFrame:
        """Return the ``path`` of each file in the source log and whether its batch is ``committed``."""
        log_paths = (
            [(self.checkpoint / "sources" / "0").path] if self.planned() >= 0 else []
        )
        log_entries = (
            spark.read.schema("path string, batchId bigint").json(log_paths).dropna()
        )
        return log_entries.select(
            "path", (col("batchId") <= self.committed()).alias("committed")
        )


def _get_latest_batch_id(directory: Location) -> int:
    return max(
        (int(entry.name.removesuffix(".compact")) for entry in directory.children()),
        default=-1,
    )
