"""Replace entire subfolders by renaming new ones into place, without deleting any data.

Spark's overwrite mode deletes the old files, so a job that fails midway loses them. Here, new
subfolders are written to a staging folder and renamed into place. The replaced subfolders are kept
next to the staging folder under ``_writes``, which table readers ignore.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import SparkSession

from feedforge.sources.filesystem import Folder


class AtomicSwapStore:
    """A single-writer store that swaps subfolders by rename. Opening it completes any interrupted swap."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self._writes = Folder(spark, f"{path.rstrip('/')}/_writes")
        self.path = self._folder.path
        latest_commit = self._writes.last_name("[0-9]*.json")
        self._last = (
            self._writes.read_json(latest_commit)
            if latest_commit
            else {"number": 0, "names": [], "note": {}}
        )
        if latest_commit and not self._writes.has(f"{self._last['draft']}/done.json"):
            self._exchange()

    @property
    def names(self) -> list[str]:
        """The names of the committed subfolders."""
        return self._last["names"]

    @property
    def note(self) -> Mapping[str, Any]:
        """The metadata recorded with the latest commit."""
        return self._last["note"]

    def draft(self) -> str:
        """Return a unique staging path to write new subfolders to."""
        return f"{self._writes.path}/draft-{uuid.uuid4().hex}/new"

    def install(
        self,
        staging_path: str,
        to_remove: Iterable[str] = (),
        note: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit the subfolders of ``staging_path``, replacing any with the same name and moving ``to_remove`` out.

        Raises:
            FileExistsError: If a destination already exists and is not managed by this store.
        """
        added = set(Folder(self._folder.spark, staging_path).names("[^_.]*"))
        existing = set(self.names)
        if conflicts := sorted(filter(self._folder.has, added - existing)):
            raise FileExistsError(
                f"{self.path}/{conflicts[0]} was not written by this job, so it is not replaced"
            )
        removed = existing & {*added, *to_remove}
        self._last = {
            "number": self._last["number"] + 1,
            "draft": staging_path.split("/")[-2],
            "added": sorted(added),
            "removed": sorted(removed),
            "names": sorted(existing - removed | added),
            "note": dict(note or {}),
        }
        self._writes.publish_json(f"{self._last['number']:010}.json", self._last)
        self._exchange()

    def _exchange(self) -> None:
        """Apply the pending renames of the latest commit and mark it complete."""
        staging_root = f"_writes/{self._last['draft']}"
        for name in self._last["removed"]:
            if not self._folder.has(f"{staging_root}/old/{name}"):
                self._folder.rename(name, f"{staging_root}/old/{name}")
        for name in self._last["added"]:
            if self._folder.has(f"{staging_root}/new/{name}"):
                self._folder.rename(f"{staging_root}/new/{name}", name)
        self._folder.publish_json(f"{staging_root}/done.json", True)
