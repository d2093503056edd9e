"""A versioned manifest for publishing data directories atomically.

Spark writes data to new directories, and one small JSON file then records which ones are current. A job that fails
before that file is created has no visible effect, and readers of the previous version are never affected.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import SparkSession

from tablewright.errors import ConcurrentCommit
from tablewright.sources.files import FileSystem


class Manifest:
    """A snapshot of a directory's latest published state, taken when opened. Assumes one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.files = FileSystem(spark, root)
        self.root = self.files.qualified(root)
        latest_file = self.files.last_name(f"{self.root}/_versions", "*.json")
        self.version = int(latest_file.removesuffix(".json")) if latest_file else 0
        self.state = (
            json.loads(self.files.read_text(self._path(self.version)))
            if latest_file
            else {}
        )

    def new_folder(self, label: str) -> str:
        sanitized_label = re.sub(r"[^\w-]", "_", label, flags=re.ASCII)[:100]
        return (
            f"{self.root}/v{self.version + 1}-{sanitized_label}-{uuid.uuid4().hex[:12]}"
        )

    def publish(self, state: dict) -> None:
        if not self.files.create_once(
            self._path(self.version + 1), json.dumps(state, indent=1, default=str)
        ):
            raise ConcurrentCommit(
                f"{self.root} changed after version {self.version} was read"
            )
        self.version += 1
        self.state = state

    def _path(self, version: int) -> str:
        return f"{self.root}/_versions/{version:012d}.json"
