"""A commit log that makes table loads idempotent."""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

from tidebook.sources.files import Location

_PENDING_PREFIX = "begun-"


@dataclass(frozen=True)
class Load:
    """Identifies one write to a table, such as a streaming micro-batch. Loads may arrive out of order."""

    source: str
    number: int = 0

    def __str__(self) -> str:
        return f"{self.source}-{self.number}"


@dataclass(frozen=True)
class LoadJournal:
    """Tracks loads with marker files, in one directory per source.

    Each contiguous range of committed loads has a commit marker named ``<first>_<last>``. An in-progress or
    interrupted load has a pending marker instead. Assumes one writer per table at a time.
    """

    folder: Location

    def has(self, load: Load) -> bool:
        """Return whether ``load`` has been committed."""
        return any(first <= load.number <= last for first, last in self._runs(load))

    def was_begun(self, load: Load) -> bool:
        """Return whether an earlier attempt may have partially written ``load``."""
        return self._note(load).exists()

    def begin(self, load: Load, replaced_partitions: Sequence[str] = ()) -> None:
        """Mark ``load`` as pending and record the partition directories it will overwrite."""
        self._note(load).write_text(json.dumps(list(replaced_partitions)))

    def finish(self, load: Load) -> None:
        """Commit a load started by this process and remove its pending marker."""
        marker_dir = self._receipts(load)
        adjacent_starts = [
            first for first, last in self._runs(load) if last == load.number - 1
        ]
        if adjacent_starts:
            (marker_dir / f"{adjacent_starts[0]}_{load.number - 1}").move_to(
                marker_dir / f"{adjacent_starts[0]}_{load.number}"
            )
        else:
            (marker_dir / f"{load.number}_{load.number}").touch()
        self._note(load).remove()

    def pass_over(self, load: Load) -> None:
        """Commit an empty load to keep the committed range contiguous."""
        if not self.has(load):
            self.begin(load)
            self.finish(load)

    def unfinished(self) -> Iterator[tuple[Load, list[str]]]:
        """Yield each started but uncommitted load with the partition directories it overwrites."""
        for marker_dir in self.folder.children():
            for marker in marker_dir.children():
                if marker.name.startswith(_PENDING_PREFIX):
                    load = Load(
                        unquote(marker_dir.name.removeprefix("from-")),
                        int(marker.name.removeprefix(_PENDING_PREFIX)),
                    )
                    if not self.has(load):
                        yield load, json.loads(marker.read_text() or "[]")

    def _runs(self, load: Load) -> list[list[int]]:
        names = (marker.name for marker in self._receipts(load).children())
        return [
            list(map(int, name.split("_")))
            for name in names
            if not name.startswith(_PENDING_PREFIX)
        ]

    def _note(self, load: Load) -> Location:
        return self._receipts(load) / f"{_PENDING_PREFIX}{load.number}"

    def _receipts(self, load: Load) -> Location:
        return self.folder / f"from-{quote(load.source, safe='')}"
