"""Structured Streaming jobs over the bronze tables and the landing files.

Every stream runs with a checkpoint in the warehouse and writes through an
exactly-once sink: the Parquet file sink (whose log lists committed files)
or ``foreachBatch`` into an idempotent store. A restart resumes from the
checkpoint, so rows are neither lost nor repeated. ``availableNow``
processes what has arrived, in as many micro-batches as the source limits
ask for, and stops.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.plans import gold as G
from spokehouse.plans import silver as S
from spokehouse.plans.incremental import CustomerStore
from spokehouse.plans.ingest import REPORT_COLUMNS, ArrivalLoader, BronzeLoader
from spokehouse.plans.layers import WarehouseBuild
from spokehouse.sources import storage
from spokehouse.sources.bronze import conform, read_landing, read_ledger, table_path
from spokehouse.sources.landing import FILE_KEY, lines_from_text, records
from spokehouse.sources.schemas import ARRIVAL_SCHEMA, BRONZE_SCHEMAS, LANDING_SCHEMA
from spokehouse.sources.warehouse import new_run_id


# Late files keep their old modification times; the file source skips files
# older than this relative to the newest it has seen, so the limit is set far
# beyond any landing delay.
MAX_FILE_AGE = "36500d"


def _source_stream(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    """A table's Parquet files as a stream; new files are picked up as they land.

    A table stored as one file is streamed from its folder, filtered to its
    name, since the file source watches folders.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if not storage.is_dir(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return conform(reader.parquet(path), schema)


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _area(b: WarehouseBuild, name: str, table: str) -> str:
    """A stream's own folder, which stays the same as files arrive, so that a restart goes on where the stream stopped.

    The file source knows files by their path alone. So when a file of an
    earlier run has changed its size or time, the stream starts anew in
    another folder. Rows of files that are gone stay.
    """
    root = b.wh.path("streams", name)
    log = f"{root}/_files"
    entries = sorted(n for n in storage.list_names(b.spark, log) if n.endswith(".json"))
    last = storage.read_json(b.spark, f"{log}/{entries[-1]}") if entries else {"area": root, "files": {}}
    area, known = last["area"], last["files"]
    files = storage.file_versions(b.spark, table_path(b.source_dir, table))
    run = new_run_id()
    if any(known.get(f, version) != version for f, version in files.items()):
        area, known = f"{root}/since-{run}", {}
    if not entries or files.keys() - known.keys():
        # Written before the stream starts, so that a stopped run's files are known, too.
        storage.write_json_atomic(b.spark, f"{log}/{run}.json", {"area": area, "files": known | files})
    return area


def stream_silver_sales(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Clean sales lines as they arrive, appending to the silver sales table, which is published."""
    b = WarehouseBuild(spark, source_dir)
    area = _area(b, "silver_sales", "crm_sales_details")
    src = _source_stream(spark, table_path(source_dir, "crm_sales_details"), BRONZE_SCHEMAS["crm_sales_details"],
                         max_files)
    _run(S.silver_sales(src).writeStream.format("parquet").option("path", f"{area}/table"), f"{area}/_checkpoint")
    b.publish("silver", {"crm_sales_details": f"{area}/table"}, new_run_id())
    return spark.read.parquet(f"{area}/table")


def fact_sales_stream(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Key streaming sales lines against gold dimensions built once; the fact table that they are appended to is published."""
    b = WarehouseBuild(spark, source_dir)
    gold = b.gold()
    area = _area(b, "fact_sales", "crm_sales_details")
    src = _source_stream(spark, table_path(source_dir, "crm_sales_details"), BRONZE_SCHEMAS["crm_sales_details"],
                         max_files)
    fact = G.fact_sales(S.silver_sales(src), gold["dim_customers"], gold["dim_products"])
    _run(fact.writeStream.format("parquet").option("path", f"{area}/table"), f"{area}/_checkpoint")
    b.publish("gold", {"fact_sales": f"{area}/table"}, new_run_id())
    return spark.read.parquet(f"{area}/table")


def sales_stream_dedup(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Pass each distinct sales line once; the seen-row state lives in the checkpoint."""
    b = WarehouseBuild(spark, source_dir)
    area = _area(b, "sales_dedup", "crm_sales_details")
    src = _source_stream(spark, table_path(source_dir, "crm_sales_details"), BRONZE_SCHEMAS["crm_sales_details"],
                         max_files)
    _run(src.dropDuplicates().writeStream.format("parquet").option("path", f"{area}/table"), f"{area}/_checkpoint")
    return spark.read.parquet(f"{area}/table")


def sales_stream_monthly_revenue(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Running lines, revenue and units per order month, kept in streaming state.

    Each micro-batch emits the complete, updated totals, which replace the
    published table in one commit; late lines update their old month.
    """
    b = WarehouseBuild(spark, source_dir)
    area = _area(b, "monthly_revenue", "crm_sales_details")
    src = _source_stream(spark, table_path(source_dir, "crm_sales_details"), BRONZE_SCHEMAS["crm_sales_details"],
                         max_files)
    sales = S.silver_sales(src)
    totals = sales.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales_amount").alias("revenue"),
        F.sum("quantity").cast("long").alias("units"))
    layer = "monthly_revenue_" + hashlib.sha1(area.encode()).hexdigest()[:12]

    def publish(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("year", "month", "lines", F.coalesce("revenue", F.lit(0.0)).alias("revenue"), "units")
        run = f"{batch_id:012d}-{new_run_id()}"
        path = b.wh.stage("streams", layer, out, run)
        b.wh.publish(layer, {"totals": path}, run_id=run)

    _run(totals.writeStream.outputMode("complete").foreachBatch(publish), f"{area}/_checkpoint")
    return b.wh.read(layer, "totals")


def customer_stream_upsert(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Upsert streaming CRM customer records into silver customers by id."""
    b = WarehouseBuild(spark, source_dir)
    area = _area(b, "customer_upsert", "crm_cust_info")
    store = CustomerStore(spark, f"{area}/store")
    src = _source_stream(spark, table_path(source_dir, "crm_cust_info"), BRONZE_SCHEMAS["crm_cust_info"], max_files)

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.upsert(batch)

    _run(src.writeStream.foreachBatch(merge), f"{area}/_checkpoint")
    run_id = new_run_id()
    path, customers = b.wh.stage_and_read("silver", "crm_cust_info", store.silver(), run_id)
    b.publish("silver", {"crm_cust_info": path}, run_id)
    return customers


def landing_stream_ingest(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """The bronze load as a file stream: each landing file name loads once.

    Each micro-batch hands whole landing files to the exactly-once loader;
    names loaded by an earlier batch are reported as repeats. The source
    must deliver every landing file's lines together, in order of
    modification time.
    """
    b = WarehouseBuild(spark, source_dir)
    area = _area(b, "landing_ingest", "landing_lines")
    loader = BronzeLoader(spark, f"{area}/bronze")
    ledger = read_ledger(spark, source_dir).checkpoint(eager=True)
    path = table_path(source_dir, "landing_lines")
    src = _source_stream(spark, path, LANDING_SCHEMA, max_files)

    def load(batch: DataFrame, batch_id: int) -> None:
        loader.load(batch, ledger, loaded_before_status="repeat")

    _run(src.writeStream.foreachBatch(load), f"{area}/_checkpoint")
    files = read_landing(spark, source_dir).select(*FILE_KEY).distinct()
    return loader.load_log().join(files, FILE_KEY, "left_semi").select(*REPORT_COLUMNS)


def stream_late_landing_files(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Load whole landing files in the order in which they arrive, whatever their modification times.

    What earlier micro-batches did with each name stands in the load's log, so
    results don't depend on how arrivals are grouped or on restarts. The source
    must deliver files in the order of their arrival numbers.
    """
    b = WarehouseBuild(spark, source_dir)
    area = _area(b, "landing_arrivals", "landing_arrivals")
    loader = ArrivalLoader(spark, f"{area}/bronze")
    ledger = read_ledger(spark, source_dir).checkpoint(eager=True)
    src = _source_stream(spark, table_path(source_dir, "landing_arrivals"), ARRIVAL_SCHEMA, max_files)

    def load(batch: DataFrame, batch_id: int) -> None:
        loader.load_arrivals(batch, ledger)

    _run(src.writeStream.foreachBatch(load), f"{area}/_checkpoint")
    return loader.load_log().select(*loader.report_columns)


def landing_folder_stream(spark: SparkSession, landing_dir: str, bronze_root: str, checkpoint: str,
                          ledger: DataFrame | None = None, max_files: int | None = None) -> DataFrame:
    """Stream CSV files landing under ``landing_dir`` into bronze, each file name once.

    The file source hands whole files to each micro-batch; their lines are
    numbered and loaded by the exactly-once loader. Returns the load report
    of every file handled so far.
    """
    reader = (spark.readStream.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
              .option("maxFileAge", MAX_FILE_AGE))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    text = reader.text(landing_dir, lineSep="\n").select("value", "_metadata")
    loader = BronzeLoader(spark, bronze_root)
    known = ledger if ledger is not None else spark.createDataFrame([], "file_name string")

    def load(batch: DataFrame, batch_id: int) -> None:
        loader.load(records(lines_from_text(batch)).checkpoint(eager=True), known, loaded_before_status="repeat")

    _run(text.writeStream.foreachBatch(load), checkpoint)
    return loader.load_log().select(*REPORT_COLUMNS)
