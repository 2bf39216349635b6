"""Crash-safe publishing with versioned manifests.

Overwriting a folder deletes the old report before the new one exists. Instead, a job writes to a new hidden
subfolder (a *part*), then commits a numbered manifest to ``_editions`` that lists the active parts. Each manifest
defines a version (an *edition*), and the highest number is current. An interrupted job leaves the last edition intact.

On a full overwrite, the new part is then renamed to ``current``, where any tool can read it, and the previous
one is moved back to the hidden parts folder.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from turnout.files import Folder

Metadata = Mapping[str, Any]

CURRENT = "current"

_PARTS = "_parts"
_PART_NAME = re.compile("[0-9]{8}-[0-9a-f]{12}")
_new_parts: ContextVar[list[tuple[str, str]]] = ContextVar("new_parts")


def _manifest_path(edition: int) -> str:
    return f"_editions/{edition:08d}.json"


class Output:
    """The output folder of a report or table, as of the edition that was current when it was opened.

    ``facts`` holds the metadata committed with the edition, such as its inputs or its last batch.
    Data and metadata are committed atomically, so a restarted job can determine exactly what has completed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        latest = self._latest_edition()
        self._adopt(
            json.loads(self.folder.read_text(_manifest_path(latest))) if latest else {}
        )

    def _latest_edition(self) -> int:
        """Find the latest edition by exponential search, relying on edition numbers being contiguous.

        This avoids listing the thousands of manifests that a stream can produce.
        """
        upper_bound = 1
        while self.folder.has(_manifest_path(upper_bound)):
            upper_bound *= 2
        editions = range(1, upper_bound)
        return bisect_left(
            editions,
            True,
            lo=upper_bound // 2,
            key=lambda n: not self.folder.has(_manifest_path(n)),
        )

    def _adopt(self, manifest: dict) -> None:
        self.edition: int = manifest.get("edition", 0)
        self.parts: list[str] = manifest.get("parts", [])
        self.facts: Metadata = manifest.get("facts", {})
        self.layout: dict = manifest.get("layout", {})
        self._shown: str | None = manifest.get("shown")
        self._shown_before: str | None = manifest.get("shown_before")

    def new_part(self) -> str:
        """Generate a unique subfolder name prefixed with the next edition number."""
        part = f"{_PARTS}/{self.edition + 1:08d}-{uuid4().hex[:12]}"
        _new_parts.get([]).append((self.folder.path, part))
        return part

    def place_of(self, part: str) -> str:
        """Return the part's current location, relative to the output folder."""
        return CURRENT if part == self._shown and not self._awaits_renaming() else part

    def path_of(self, part: str) -> str:
        return f"{self.folder.path}/{self.place_of(part)}"

    def paths(self) -> list[str]:
        """Return the data paths of the current edition."""
        return [self.path_of(part) for part in self.parts]

    def states(self, facts: Metadata) -> bool:
        """Return whether a fully published edition exists and its metadata includes ``facts``."""
        metadata_matches = all(
            self.facts.get(name) == value for name, value in facts.items()
        )
        is_in_place = self._shown is None or (
            self.folder.has(CURRENT) and not self._awaits_renaming()
        )
        return self.edition > 0 and metadata_matches and is_in_place

    def publish(
        self,
        parts: Sequence[str],
        facts: Metadata | None = None,
        current_part: str | None = None,
    ) -> None:
        """Commit ``parts`` as a new edition. Raises ``FileExistsError`` if a concurrent writer committed first."""
        if self.folder.has(_manifest_path(self.edition + 1)):
            raise FileExistsError(
                f"Another job has published {self.folder.path} meanwhile."
            )
        self._finish_renaming()
        manifest = {
            "edition": self.edition + 1,
            "parts": list(parts),
            "facts": dict(facts or {}),
            "layout": self.layout,
        }
        manifest_json = json.dumps(
            manifest | {"shown": current_part, "shown_before": self._shown}, indent=1
        )
        self.folder.create_text(_manifest_path(manifest["edition"]), manifest_json)
        self._adopt(json.loads(manifest_json))
        self._finish_renaming()

    def replace_with(self, part: str, facts: Metadata | None = None) -> None:
        """Overwrite the output with a single part, published in the ``current`` subfolder."""
        if not (self._shown or self._shown_before) and self.folder.has(CURRENT):
            raise FileExistsError(
                f"{self.folder.path}/{CURRENT} belongs to someone else."
            )
        self.publish([part], facts, part)

    def superseded(self) -> list[str]:
        """List the part paths that no current or future edition needs, for a retention policy to delete."""
        names = Folder(self.spark, f"{self.folder.path}/{_PARTS}").names()
        candidate_parts = [
            f"{_PARTS}/{name}"
            for name in names
            if _PART_NAME.match(name) and int(name[:8]) <= self.edition
        ]
        active_parts = {"/".join(part.split("/")[:2]) for part in self.parts}
        return [
            self.path_of(part) for part in candidate_parts if part not in active_parts
        ]

    def _awaits_renaming(self) -> bool:
        return self._shown is not None and self.folder.has(self._shown)

    def _finish_renaming(self) -> None:
        """Sync ``current`` with the manifest. Idempotent: after an interruption, only pending renames are run."""
        rename_pending = self._awaits_renaming()
        if (
            self._shown_before
            and (rename_pending or not self._shown)
            and self.folder.has(CURRENT)
        ):
            self.folder.rename(CURRENT, self._shown_before)
        if rename_pending:
            self.folder.rename(self._shown, CURRENT)


class StreamPartTracker:
    """Tracks the parts written by one running stream and deletes them once they are superseded."""

    # Number of extra batches to retain a superseded part, so that in-flight reads can finish.
    GRACE_BATCHES = 2

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._idle_batches: dict[tuple[str, str], int] = {}

    @contextmanager
    def batch(self) -> Iterator[None]:
        token = _new_parts.set([])
        try:
            yield
            self._idle_batches |= dict.fromkeys(_new_parts.get(), 0)
        finally:
            _new_parts.reset(token)
        outputs = {
            path: Output(self._spark, path)
            for path in {path for path, _ in self._idle_batches}
        }
        for path, part in [
            (path, part)
            for path, part in self._idle_batches
            if part not in outputs[path].parts
        ]:
            self._idle_batches[path, part] += 1
            if self._idle_batches[path, part] > self.GRACE_BATCHES:
                outputs[path].folder.remove(part)
                del self._idle_batches[path, part]
