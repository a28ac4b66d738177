"""A small record that changes in one step.

Each change is saved as a new file with the next number, written beside its
place and renamed into it.  Readers take the newest one, so they see the record
before a change or after it, and nothing in between.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from tagtide.sources import fs


class Manifest:
    """The newest version of a record kept under ``path``; ``default`` until there is one."""

    def __init__(self, spark: SparkSession, path: str, default: dict) -> None:
        self.spark, self.path, self.default = spark, path, default
        self.version, self.saved = 0, []

    def load(self) -> dict:
        names = fs.list_children(self.spark, self.path) if fs.exists(self.spark, self.path) else []
        self.version = max((int(n.split(".")[0]) for n in names if n.endswith(".json")), default=0)
        return json.loads(fs.read_text(self.spark, self._file())) if self.version else dict(self.default)

    def _file(self) -> str:
        return f"{self.path}/{self.version}.json"

    def save(self, record: dict) -> None:
        """Make ``record`` the newest version; fails if another writer took its number."""
        self.version += 1
        fs.write_text(self.spark, f"{self._file()}.part", json.dumps(record))
        fs.rename(self.spark, f"{self._file()}.part", self._file())
        self.saved.append(self._file())
        if len(self.saved) > 2:
            fs.delete_own(self.spark, self.saved.pop(0))
