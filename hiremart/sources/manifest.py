"""JSON manifests that record which Parquet folders make up each published table."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from hiremart.runtime.filesystem import Location


@dataclass(frozen=True)
class Version:
    """A table version: a full snapshot in ``base`` plus the change sets written since.

    Folders are relative to the warehouse. ``buckets`` is 0 for an unbucketed base.
    ``appends_only`` is true as long as no change set updates or deletes rows.
    """

    base: str | None = None
    buckets: int = 0
    changes: list[str] = field(default_factory=list)
    appends_only: bool = True

    @property
    def folders(self) -> list[str]:
        return [self.base, *self.changes] if self.base else self.changes


@dataclass(frozen=True)
class Manifest:
    """A published warehouse snapshot: table versions and the progress of each incremental job."""

    number: int = 0
    tables: dict[str, Version] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)

    def latest(self, folder: Location) -> Manifest:
        """Return the latest manifest, searching forward from this one.

        Manifests are numbered consecutively, so an exponential search needs only a few existence
        checks even for a long history.
        """
        latest_number, step = self.number, 1
        while step:
            if _file(folder, latest_number + step).exists():
                latest_number = latest_number + step
                step = step * 2
            else:
                step //= 2
        return (
            self
            if latest_number == self.number
            else self._load(_file(folder, latest_number))
        )

    def save(self, folder: Location) -> None:
        _file(folder, self.number).create_text(json.dumps(asdict(self), indent=1))

    @classmethod
    def _load(cls, file: Location) -> Manifest:
        data = json.loads(file.read_text())
        tables = {name: Version(**version) for name, version in data["tables"].items()}
        return cls(data["number"], tables, data["progress"])


def _file(folder: Location, number: int) -> Location:
    return folder / f"{number:012d}.json"
