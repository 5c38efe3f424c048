"""The warehouse: layered tables with all-or-nothing publication.

Each build writes its tables into fresh run directories
``<root>/<layer>/<table>/run-<id>``; nothing a reader uses is touched while
the build runs. Publishing a set of tables, of one layer or several, then
writes one small numbered commit file that names the current directory of every
table. The file is written to a temporary name and renamed, so a reader sees
either the old set of tables or the new one, never a mix, and a failed build
leaves the published tables as they were.

The warehouse root is the session setting ``spark.spokehouse.warehouse`` or,
when unset, ``spark.sql.warehouse.dir`` (the cluster's shared warehouse).
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from spokehouse.sources import storage

WAREHOUSE_CONF = "spark.spokehouse.warehouse"


def warehouse_base(spark: SparkSession) -> str:
    base = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def new_run_id() -> str:
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """Layers (bronze, silver, gold, ...) of tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str) -> "Warehouse":
        """The warehouse fed by one source folder, under the session's base."""
        slug = re.sub(r"[^A-Za-z0-9]+", "_", source_dir.rstrip("/").split("/")[-1]).strip("_") or "source"
        digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:10]
        return cls(spark, f"{warehouse_base(spark)}/spokehouse/{slug}-{digest}")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    # -- staging -------------------------------------------------------
    def stage(self, layer: str, name: str, df: DataFrame, run_id: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` into a fresh run directory; returns its path."""
        target = self.path(layer, name, f"run-{run_id}")
        writer = df.write.mode("overwrite").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return target

    def stage_and_read(self, layer: str, name: str, df: DataFrame, run_id: str) -> tuple[str, DataFrame]:
        """Stage ``df`` and read it back, so later steps start from the written table."""
        target = self.stage(layer, name, df, run_id)
        return target, self.spark.read.parquet(target)

    # -- publication ---------------------------------------------------
    def _last_commit(self) -> tuple[int, dict]:
        """The number and content of the newest commit."""
        folder = self.path("_commits")
        numbers = [int(n[:-5]) for n in storage.list_names(self.spark, folder) if re.fullmatch(r"[0-9]+\.json", n)]
        if not numbers:
            return 0, {"layers": {}, "notes": {}}
        return max(numbers), storage.read_json(self.spark, f"{folder}/{max(numbers):012d}.json")

    def current(self, layer: str) -> dict[str, dict]:
        """The published tables of ``layer``: name -> {path, snapshot, run}."""
        return self._last_commit()[1]["layers"].get(layer, {})

    def note(self, name: str):
        """What the newest publication that set this note recorded; None if none did."""
        return self._last_commit()[1]["notes"].get(name)

    def publish_layers(self, layers: dict[str, dict[str, str]], snapshot: str | None = None, run_id: str | None = None,
                       notes: dict | None = None) -> None:
        """Make the staged tables of several layers (layer -> name -> path) current in one step, with ``notes``.

        A commit is written only under a number that no other job has taken.
        Otherwise it is made anew on top of that job's, so none is lost.
        """
        run_id = run_id or new_run_id()
        while True:
            number, last = self._last_commit()
            merged = {layer: dict(tables) for layer, tables in last["layers"].items()}
            for layer, tables in layers.items():
                merged.setdefault(layer, {}).update(
                    {name: {"path": path, "snapshot": snapshot, "run": run_id} for name, path in tables.items()})
            commit = {"run": run_id, "layers": merged, "notes": last["notes"] | (notes or {})}
            if storage.write_json_new(self.spark, f"{self.path('_commits')}/{number + 1:012d}.json", commit):
                return

    def publish(self, layer: str, tables: dict[str, str], snapshot: str | None = None, run_id: str | None = None) -> None:
        """Make the staged ``tables`` (name -> path) current in one step."""
        self.publish_layers({layer: tables}, snapshot, run_id)

    def read(self, layer: str, name: str) -> DataFrame:
        entry = self.current(layer).get(name)
        if entry is None:
            raise LookupError(f"no published table {layer}.{name} in {self.root}")
        return self.spark.read.parquet(entry["path"])

    def published_for(self, layer: str, names: list[str], snapshot: str) -> dict[str, DataFrame] | None:
        """The published tables when all were built from ``snapshot``, else None."""
        cur = self.current(layer)
        if all(n in cur and cur[n].get("snapshot") == snapshot for n in names):
            return {n: self.spark.read.parquet(cur[n]["path"]) for n in names}
        return None
