"""Loading landing CSV files into the typed bronze tables exactly once.

The load keeps three datasets under ``<warehouse>/<area>``, each partitioned
by ``load_batch``:

* ``<table>``: the typed rows of each loaded file, with its file key;
* ``processed_files``: the ledger of loaded file names;
* ``_load_log``: one report row per file handled, whatever its status.

The load log is written last and is the commit record: rows and ledger
entries count only for batches that appear in it. A batch's id is a
fingerprint of the files it handles, so a run that stops midway and is
started again writes the same batch again, overwriting its own partitions
rather than adding rows twice; a run that finds nothing new writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokehouse.operators.changes import row_changes
from spokehouse.operators.quality import union_all
from spokehouse.sources import storage
from spokehouse.sources.landing import (
    FILE_KEY, data_lines, file_validity, landing_files, lines_from_content, records, target_table, typed_rows,
)
from spokehouse.sources.schemas import BRONZE_SCHEMAS

REPORT_COLUMNS = [*FILE_KEY, "target_table", "status", "rows_loaded"]
BATCH = "load_batch"


def file_statuses(files: DataFrame, ledger_names: DataFrame, loaded_before: DataFrame, loaded_before_status: str = "ledger",
                  order: str = "modified_at") -> DataFrame:
    """``files`` with each file's ``status``: ledger, repeat, failed or loaded, and its ``rows_loaded``.

    ``files`` tells by ``valid`` whether a file parses. ``ledger_names`` are
    names loaded before this load. ``loaded_before`` has a ``file_name`` and its
    ``order`` for each file that earlier runs of this load have loaded. With
    the status ``ledger``, all files of these names get it. With ``repeat``,
    they compete with the new ones: of each name, files later in ``order`` than
    the first that parses repeat it. Files at the same place load together.
    """
    ledger = ledger_names.where(F.col("file_name").isNotNull()).select(
        F.col("file_name").alias("_l")).distinct().withColumn("_in_ledger", F.lit(True))
    before = loaded_before.groupBy(F.col("file_name").alias("_b")).agg(F.min(order).alias("_before"))
    valid = files.where("valid").groupBy(F.col("file_name").alias("_v")).agg(F.min(order).alias("_first"))
    files = files.join(ledger, F.col("file_name") == F.col("_l"), "left").join(
        before, F.col("file_name") == F.col("_b"), "left").join(valid, F.col("file_name") == F.col("_v"), "left")
    is_before = F.col("_before").isNotNull() if loaded_before_status == "ledger" else F.lit(False)
    status = (
        F.when(F.col("_in_ledger").isNotNull() | is_before, F.lit("ledger"))
        .when(F.least("_before", "_first") < F.col(order), F.lit("repeat"))
        .when(F.col("valid"), F.lit("loaded"))
        .otherwise(F.lit("failed"))
    )
    files = files.withColumn("status", status).drop("_l", "_b", "_v", "_in_ledger", "_before", "_first")
    return files.withColumn("rows_loaded", F.when(F.col("status") == "loaded", F.col("data_lines")).otherwise(F.lit(0)).cast("long"))


class BronzeLoader:
    """Exactly-once loading of landing files into bronze tables under ``root``."""

    #: What identifies a file, and which of two files of one name came first.
    key = FILE_KEY
    key_types = [T.StringType(), T.StringType(), T.TimestampNTZType()]
    order = "modified_at"
    report_columns = REPORT_COLUMNS

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _schema(self, name: str) -> T.StructType:
        key = [T.StructField(c, t) for c, t in zip(self.key, self.key_types)]
        batch = [T.StructField(BATCH, T.StringType())]
        if name == "_load_log":
            types = {"late": T.BooleanType(), "rows_loaded": T.LongType()}
            rest = [T.StructField(c, types.get(c, T.StringType())) for c in self.report_columns if c not in self.key]
            return T.StructType(key + rest + batch)
        if name == "processed_files":
            return T.StructType([T.StructField("file_name", T.StringType())] + batch)
        return T.StructType(key + [T.StructField("line_no", T.IntegerType())]
                            + list(BRONZE_SCHEMAS[name].fields) + batch)

    def _read(self, name: str) -> DataFrame:
        """A dataset of this load; empty before anything is written."""
        if not storage.exists(self.spark, self.path(name)):
            return self.spark.createDataFrame([], self._schema(name))
        return self.spark.read.schema(self._schema(name)).parquet(self.path(name))

    def load_log(self) -> DataFrame:
        """The report of every file handled so far."""
        return self._read("_load_log")

    def batches(self) -> list[str]:
        """The ids of the committed batches; there is one a load that found new files."""
        return sorted(r[BATCH] for r in self.load_log().select(BATCH).distinct().collect())

    def committed(self, df: DataFrame) -> DataFrame:
        """Rows of committed batches only."""
        return df.join(self.load_log().select(BATCH).distinct(), BATCH, "left_semi")

    def table(self, name: str, batches: list[str] | None = None) -> DataFrame:
        """The committed rows of a bronze table, or those of ``batches``, without load bookkeeping."""
        rows = self._read(name)
        rows = self.committed(rows) if batches is None else rows.where(F.col(BATCH).isin(batches))
        return rows.select(*[f.name for f in BRONZE_SCHEMAS[name].fields])

    def ledger(self) -> DataFrame:
        return self.committed(self._read("processed_files"))

    def _write(self, df: DataFrame, name: str) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).parquet(self.path(name)))

    def _judged(self, files: DataFrame, log: DataFrame) -> DataFrame:
        """Room for further columns of the report."""
        return files

    def load(self, lines: DataFrame, source_ledger: DataFrame, loaded_before_status: str = "ledger",
             files: DataFrame | None = None) -> DataFrame:
        """Load the files not handled before; return the report of every landing file.

        ``files`` lists them where some have no lines.
        """
        log = self.load_log()
        files = (lines if files is None else files).select(*self.key).distinct()
        new = files.join(log.select(*self.key), self.key, "left_anti")
        parsed, report = self._parsed(new, lines)
        before = log.where(F.col("status") == "loaded").select("file_name", self.order)
        report = self._judged(file_statuses(report, source_ledger, before, loaded_before_status, self.order), log)
        report = report.select(*self.report_columns).checkpoint(eager=True)
        batch = self._batch_id(report)
        if batch is not None:
            loaded = report.where(F.col("status") == "loaded").select(*self.key, "target_table")
            self._write_rows(loaded, parsed, batch)
            self._write(loaded.select("file_name").distinct().withColumn(BATCH, F.lit(batch)), "processed_files")
            self._write(report.withColumn(BATCH, F.lit(batch)), "_load_log")
        return self.load_log().join(files, self.key, "left_semi").select(*self.report_columns)

    def _parsed(self, files: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The data lines of ``files``, split and matched to their header once, and whether each file is ``valid``."""
        lines = lines.join(F.broadcast(files), self.key, "left_semi")
        # The checks and every bronze table read the checkpointed result.
        parsed = data_lines(lines, self.key).checkpoint(eager=True)
        found = landing_files(lines, self.key).join(file_validity(lines, parsed, self.key), self.key)
        has_header = lines.where("line_no = 1").select(*self.key).distinct().withColumn("_header", F.lit(True))
        report = files.join(found, self.key, "left").join(has_header, self.key, "left").withColumns({
            "valid": F.coalesce(F.col("valid") & F.col("_header"), F.lit(False)),
            "target_table": F.coalesce("target_table", target_table(F.col("file_name")))})
        return parsed, report

    def _write_rows(self, files: DataFrame, parsed: DataFrame, batch: str) -> None:
        """Write the typed rows of ``files`` to their bronze tables."""
        for table in BRONZE_SCHEMAS:
            files_of = files.where(F.col("target_table") == table).select(*self.key)
            rows = typed_rows(parsed.join(F.broadcast(files_of), self.key, "left_semi"), table, self.key)
            self._write(rows.withColumn(BATCH, F.lit(batch)), table)

    def _batch_id(self, report: DataFrame) -> str | None:
        """An order-independent fingerprint of the files in ``report``; None when empty."""
        h = F.xxhash64(*self.key)
        row = report.agg(F.count(F.lit(1)).alias("n"), F.sum(h.cast("decimal(38,0)")).alias("s"),
                         F.bit_xor(h).alias("x")).collect()[0]
        if row["n"] == 0:
            return None
        return f"{row['n']}-{abs(int(row['s'])) % (10 ** 18):018d}-{int(row['x']) & 0xFFFFFFFFFFFFFFFF:016x}"


class ArrivalLoader(BronzeLoader):
    """The load of files that are told apart by the number of their arrival, whatever their modification times.

    The first arrival of a name that parses is loaded. ``late`` marks arrivals
    that are older than an earlier one of their name.

    :meth:`replace_corrected` puts newer versions in the place of loaded files.
    It only adds rows; the list of replacements says which version of each file
    counts, and one small file makes the replacements of a run count together.
    """

    key = ["arrival_no", *FILE_KEY]
    key_types = [T.LongType(), *BronzeLoader.key_types]
    order = "arrival_no"
    report_columns = [*key, "target_table", "status", "late", "rows_loaded"]

    def load_arrivals(self, arrivals: DataFrame, source_ledger: DataFrame) -> DataFrame:
        """Load whole files, given with their ``content``; earlier arrivals must have been loaded before or be among them."""
        lines = records(lines_from_content(arrivals, self.key), self.key).checkpoint(eager=True)
        return self.load(lines, source_ledger, "repeat", arrivals)

    def _judged(self, files: DataFrame, log: DataFrame) -> DataFrame:
        names = files.select("file_name").distinct()
        known = log.join(names, "file_name", "left_semi").groupBy("file_name").agg(F.max("modified_at").alias("_newest"))
        earlier = Window.partitionBy("file_name").orderBy("arrival_no").rowsBetween(Window.unboundedPreceding, -1)
        newest = F.greatest(F.max("modified_at").over(earlier), F.col("_newest"))
        late = F.coalesce(newest > F.col("modified_at"), F.lit(False))
        return files.join(known, "file_name", "left").withColumn("late", late).drop("_newest")

    def _schema(self, name: str) -> T.StructType:
        if name != "replacements":
            return super()._schema(name)
        types = [*zip(self.key, self.key_types), ("target_table", T.StringType()), ("rows_loaded", T.LongType()), (BATCH, T.StringType())]
        return T.StructType([T.StructField(c, t) for c, t in types])

    def _versions(self) -> DataFrame:
        """Each loaded file and each version that replaced one, with the batch that wrote its rows."""
        done = [name.removesuffix(".json") for name in storage.list_names(self.spark, self.path("replaced")) if name[0] != "."]
        columns = [*self.key, "target_table", "rows_loaded", BATCH]
        loaded = self.load_log().where("status = 'loaded'").select(*columns)
        return loaded.unionByName(self._read("replacements").where(F.col(BATCH).isin(done)).select(*columns))

    def current(self) -> DataFrame:
        """The version of each file that bronze holds: the last modified one, or of several the last to arrive."""
        versions = self._versions()
        newest = F.max_by(F.struct(*versions.columns), F.struct("modified_at", "arrival_no"))
        return versions.groupBy("file_name").agg(newest.alias("v")).select("v.*")

    def _rows(self, name: str, versions: DataFrame) -> DataFrame:
        return self._read(name).join(versions.select("arrival_no", BATCH), ["arrival_no", BATCH], "left_semi")

    def table(self, name: str, batches: list[str] | None = None) -> DataFrame:
        """The rows of the current versions, or those loaded by ``batches``, without load bookkeeping."""
        if batches is not None:
            return super().table(name, batches)
        return self._rows(name, self.current()).select(*BRONZE_SCHEMAS[name].names)

    def replace_corrected(self, arrivals: DataFrame) -> None:
        """Replace the rows of loaded files by those of their newest version among ``arrivals`` that parses.

        Only versions newer than the current one are parsed. A run that stops
        midway changes nothing, and a run without newer versions writes nothing.
        """
        age = F.struct("modified_at", "arrival_no")
        held = self.current().select("file_name", age.alias("_held"))
        newer = arrivals.join(held, "file_name").where(age > F.col("_held")).select(*self.key, "content")
        lines = records(lines_from_content(newer, self.key), self.key).checkpoint(eager=True)
        parsed, report = self._parsed(newer.select(*self.key), lines)
        version = F.struct(*self.key, "target_table", F.col("data_lines").alias("rows_loaded"))
        chosen = report.where("valid").groupBy("file_name").agg(F.max_by(version, age).alias("v")).select("v.*").checkpoint(eager=True)
        files = self._batch_id(chosen)
        if files is not None:
            batch = f"replaced-{files}"
            self._write_rows(chosen, parsed, batch)
            self._write(chosen.withColumn(BATCH, F.lit(batch)), "replacements")
            storage.write_json_new(self.spark, f"{self.path('replaced')}/{batch}.json", {"batch": batch})

    def corrections(self) -> DataFrame:
        """Per loaded file: the version first loaded, the current one, and the rows that only one of them has."""
        first = self.load_log().where("status = 'loaded'").select(*self.key, "target_table", "rows_loaded", BATCH)
        now = self.current().select("file_name", F.col("arrival_no").alias("current_no"), F.col("rows_loaded").alias("rows_after"))
        pairs = first.join(now, "file_name").checkpoint(eager=True)
        replaced = pairs.where("arrival_no <> current_no").select("file_name")
        old, new = first.join(replaced, "file_name", "left_semi"), self.current().join(replaced, "file_name", "left_semi")
        changes = []
        for name, schema in BRONZE_SCHEMAS.items():
            sides = [self._rows(name, side).select("file_name", *schema.names) for side in (old, new)]
            changes.append(row_changes(*sides, by=["file_name"]).select("file_name", "removed", "added"))
        none = F.lit(0).cast("long")
        return pairs.join(union_all(changes), "file_name", "left").select(
            "file_name", "target_table", F.col("arrival_no").alias("loaded_no"), "current_no", F.col("rows_loaded").alias("rows_before"),
            "rows_after", F.coalesce("removed", none).alias("removed"), F.coalesce("added", none).alias("added"))
