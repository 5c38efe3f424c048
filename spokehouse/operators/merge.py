"""Tables that are kept by key: batches replace the buckets they touch, in one step.

A keyed table is a set of buckets, by the hash of the key, and a numbered list
of the files that hold each one. Changing some buckets writes new files and then
a new list, so the cost follows the size of the batch, and readers see either
the old table or the new one. Replaced files stay for readers that still use
them. The number of buckets doubles as the table grows, so that any bucket fits
one task.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokehouse.sources import storage
from spokehouse.sources.warehouse import new_run_id

BUCKET = "_bucket"
#: Rows of a bucket, on average, beyond which the number of buckets doubles.
BUCKET_ROWS = 1_000_000


class KeyedTable:
    """Rows by ``key``, a column that may be NULL; all rows of a key lie in one bucket."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key

    def _version(self) -> tuple[int, dict]:
        """The number of the newest list of files, and the list."""
        numbers = [int(n[:-5]) for n in storage.list_names(self.spark, f"{self.path}/_versions") if n.endswith(".json")]
        if not numbers:
            return 0, {"schema": None, "buckets": 1, "files": {}}
        return max(numbers), storage.read_json(self.spark, f"{self.path}/_versions/{max(numbers):012d}.json")

    def _rows(self, version: dict, buckets: set[int] | None = None) -> DataFrame:
        paths = [f"{self.path}/{path}" for b, (path, _) in version["files"].items() if buckets is None or int(b) in buckets]
        schema = T.StructType.fromJson(json.loads(version["schema"]))
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def exists(self) -> bool:
        return self._version()[0] > 0

    def read(self) -> DataFrame:
        return self._rows(self._version()[1])

    def _bucket(self, column: str, n: int):
        return F.pmod(F.xxhash64(column), F.lit(n)).cast("int")

    def _written(self, rows: DataFrame, n: int) -> dict[str, tuple[str, int]]:
        """Write ``rows`` by bucket; the folder and number of rows of each."""
        folder = f"files-{new_run_id()}"
        rows.withColumn(BUCKET, self._bucket(self.key, n)).repartition(BUCKET).write.partitionBy(BUCKET).parquet(f"{self.path}/{folder}")
        back = self.spark.read.schema(T.StructType([*rows.schema, T.StructField(BUCKET, T.IntegerType())])).parquet(f"{self.path}/{folder}")
        return {str(r[BUCKET]): (f"{folder}/{BUCKET}={r[BUCKET]}", r["count"]) for r in back.groupBy(BUCKET).count().collect()}

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the whole table."""
        rows = rows.checkpoint(eager=True)
        while not self._replaced(self._version()[0], rows, rows.count()):
            pass

    def _replaced(self, number: int, rows: DataFrame, count: int) -> bool:
        n = 1
        while count > n * BUCKET_ROWS:
            n *= 2
        return self._commit(number, rows.schema, n, self._written(rows, n))

    def _commit(self, number: int, schema: T.StructType, n: int, files: dict) -> bool:
        """False if another job changed the table since version ``number``."""
        version = {"schema": schema.json(), "buckets": n, "files": files}
        return storage.write_json_new(self.spark, f"{self.path}/_versions/{number + 1:012d}.json", version)

    def change(self, keys: DataFrame, rows_after: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the buckets that hold ``keys`` (one column) by what ``rows_after`` makes of their rows.

        It must keep the rows of other keys, and may be called again if another
        job changes the table at the same time.
        """
        while True:
            number, version = self._version()
            if number == 0:
                raise LookupError(f"no table at {self.path}")
            n = version["buckets"]
            touched = {r[0] for r in keys.select(self._bucket(keys.columns[0], n)).distinct().collect()}
            if not touched:
                return
            rows = rows_after(self._rows(version, touched))
            files = {b: f for b, f in version["files"].items() if int(b) not in touched} | self._written(rows, n)
            if self._commit(number, rows.schema, n, files):
                count = sum(count for _, count in files.values())
                if count > 2 * n * BUCKET_ROWS:
                    self._replaced(number + 1, self.read(), count)
                return
