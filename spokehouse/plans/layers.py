"""Building, checking and publishing the silver and gold layers.

``WarehouseBuild`` ties one source folder of bronze tables to its warehouse.
Every build stages its tables in fresh run directories, reads them back (so
later steps start from written Parquet rather than a long lineage), checks
them, and publishes a layer's tables together in one commit.

Published tables remember the source snapshot (file sizes and modification
times of the bronze tables, plus the reference date) they were built from;
reports reuse the published tables of the current snapshot instead of
rebuilding them, as dashboards read a published warehouse. Where there are
none, reports build their own and keep them apart from the published ones.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.operators.changes import row_changes
from spokehouse.operators.quality import key_repeats, run_checks, union_all
from spokehouse.plans import gold as G
from spokehouse.plans import silver as S
from spokehouse.plans.checks import GOLD_CHECKS, SILVER_CHECKS, SILVER_KEYS
from spokehouse.plans.ingest import BronzeLoader
from spokehouse.session import ensure_checkpoint_dir
from spokehouse.sources import storage
from spokehouse.sources.bronze import Bronze, read_landing, read_ledger, table_path
from spokehouse.sources.schemas import BRONZE_TABLES
from spokehouse.sources.warehouse import Warehouse, new_run_id


#: Layers of tables that reports built for themselves.
REPORT_LAYERS = {"silver": "report_silver", "gold": "report_gold"}


class RepeatedKeys(Exception):
    """A guarded build found repeated keys; ``report`` counts them per table."""

    def __init__(self, models: list[str], report: DataFrame):
        super().__init__(f"repeated keys in {', '.join(models)}")
        self.report = report


class WarehouseBuild:
    """Builds of one source folder; ``loads`` names the landing loads whose rows count as bronze, too."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of=None, loads: list[str] = ()):
        self.spark = spark
        self.source_dir = source_dir
        # The session's date, so that the snapshot and the rules for dates agree.
        self.as_of = as_of if as_of is not None else spark.sql("SELECT current_date()").first()[0]
        self.wh = Warehouse.for_source(spark, source_dir)
        self.loads = sorted(loads)
        self.bronze = Bronze(spark, source_dir, self.loader(), self.loads) if loads else Bronze(spark, source_dir)
        ensure_checkpoint_dir(spark, self.wh.path("_checkpoints"))
        self._snapshot: str | None = None

    def loader(self) -> BronzeLoader:
        """The load of this folder's landing files."""
        return BronzeLoader(self.spark, self.wh.path("bronze_load"))

    # -- snapshot ------------------------------------------------------
    def snapshot(self) -> str:
        if self._snapshot is None:
            files = storage.fingerprint(self.spark, [table_path(self.source_dir, t) for t in BRONZE_TABLES])
            loads = f"+{hashlib.sha256(' '.join(self.loads).encode()).hexdigest()[:20]}" if self.loads else ""
            self._snapshot = f"{files}{loads}@{self.as_of}"
        return self._snapshot

    # -- silver --------------------------------------------------------
    def silver_model(self, name: str, strict: bool = True) -> DataFrame:
        """The silver model ``name`` as a lazy DataFrame over bronze."""
        b = self.bronze
        if name == "crm_cust_info":
            return S.silver_customers(b.table("crm_cust_info"))
        if name == "crm_product_info":
            return S.silver_products(b.table("crm_prd_info"))
        if name == "crm_sales_details":
            return S.silver_sales(b.table("crm_sales_details"), strict)
        if name == "erp_customer_info":
            return S.silver_erp_customers(b.table("erp_cust_az12"), self.as_of)
        if name == "erp_customer_locations":
            return S.silver_erp_locations(b.table("erp_loc_a101"))
        if name == "erp_px_cat":
            return S.silver_erp_categories(b.table("erp_px_cat_g1v2"))
        raise KeyError(name)

    def stage_silver(self, names=S.SILVER_TABLES, run_id: str | None = None) -> tuple[str, dict[str, str], dict[str, DataFrame]]:
        """Write the silver models into a fresh run; nothing is published."""
        run_id = run_id or new_run_id()
        paths, frames = {}, {}
        for name in names:
            paths[name], frames[name] = self.wh.stage_and_read("silver", name, self.silver_model(name), run_id)
        return run_id, paths, frames

    def publish(self, layer: str, paths: dict[str, str], run_id: str) -> None:
        self.wh.publish(layer, paths, snapshot=self.snapshot(), run_id=run_id)

    def build_silver(self, names=S.SILVER_TABLES) -> dict[str, DataFrame]:
        """Rebuild and publish silver tables together; on any failure publish none."""
        run_id, paths, frames = self.stage_silver(names)
        self.publish("silver", paths, run_id)
        return frames

    def _built(self, layer: str, names) -> dict[str, DataFrame] | None:
        """Tables of the current snapshot, published or built by a report before."""
        for place in (layer, REPORT_LAYERS[layer]):
            tables = self.wh.published_for(place, list(names), self.snapshot())
            if tables is not None:
                return tables
        return None

    def silver(self, names=S.SILVER_TABLES) -> dict[str, DataFrame]:
        """Silver tables of the current snapshot. Those missing are built for reports; the published tables stay."""
        tables = self._built("silver", names)
        if tables is None:
            tables = {name: found[name] for name in names if (found := self._built("silver", [name]))}
            run_id, paths, new = self.stage_silver([name for name in names if name not in tables])
            if new:
                self.publish(REPORT_LAYERS["silver"], paths, run_id)
            tables |= new
        return tables

    def build_guarded(self, names=tuple(SILVER_KEYS)) -> DataFrame:
        """Rebuild silver tables with unique keys and publish them; returns the key report.

        If any key repeats, the tables without repeats are published, the
        others stay as they were, and :class:`RepeatedKeys` is raised.
        """
        run_id, paths, frames = self.stage_silver(names)
        report = self.wh.stage_and_read("reports", "unique_keys", self.key_report(frames), run_id)[1]
        failing = sorted(r["model"] for r in report.where("repeated_keys > 0").select("model").collect())
        clean = {n: p for n, p in paths.items() if n not in failing}
        if clean:
            self.publish("silver", clean, run_id)
        if failing:
            raise RepeatedKeys(failing, report)
        return report

    # -- gold ----------------------------------------------------------
    @staticmethod
    def gold_model(name: str, silver: dict[str, DataFrame], gold: dict[str, DataFrame]) -> DataFrame:
        """The gold model ``name``; the fact also needs the dimensions in ``gold``."""
        if name == "dim_customers":
            return G.dim_customers(silver["crm_cust_info"], silver["erp_customer_info"], silver["erp_customer_locations"])
        if name == "dim_products":
            return G.dim_products(silver["crm_product_info"], silver["erp_px_cat"])
        if name == "dim_dates":
            return G.dim_dates(silver["crm_sales_details"])
        if name == "fact_sales":
            return G.fact_sales(silver["crm_sales_details"], gold["dim_customers"], gold["dim_products"])
        raise KeyError(name)

    def stage_gold(self, silver: dict[str, DataFrame], run_id: str | None = None,
                   names=G.GOLD_TABLES) -> tuple[str, dict[str, str], dict[str, DataFrame]]:
        """Write gold tables into a fresh run, dimensions first; the fact needs those of customers and products."""
        run_id = run_id or new_run_id()
        paths, frames = {}, {}
        for name in names:
            paths[name], frames[name] = self.wh.stage_and_read("gold", name, self.gold_model(name, silver, frames), run_id)
        return run_id, paths, frames

    def build_gold(self) -> dict[str, DataFrame]:
        run_id, paths, frames = self.stage_gold(self.silver())
        self.publish("gold", paths, run_id)
        return frames

    def build_fact(self) -> DataFrame:
        """Rebuild and publish the fact against the dimensions of the current snapshot.

        Dimensions already published for this snapshot are reused; otherwise
        the whole star schema is rebuilt and published together.
        """
        dims = self._built("gold", ["dim_customers", "dim_products", "dim_dates"])
        if dims is None:
            return self.build_gold()["fact_sales"]
        run_id = new_run_id()
        fact = G.fact_sales(self.silver(["crm_sales_details"])["crm_sales_details"], dims["dim_customers"], dims["dim_products"])
        path, out = self.wh.stage_and_read("gold", "fact_sales", fact, run_id)
        self.publish("gold", {"fact_sales": path}, run_id)
        return out

    def gold(self, names=G.GOLD_TABLES) -> dict[str, DataFrame]:
        """Gold tables of the current snapshot. If any is missing, all are built for reports; the published tables stay."""
        tables = self._built("gold", names)
        if tables is None:
            sources = {source for name in names for source in G.GOLD_SOURCES[name]}
            run_id, paths, tables = self.stage_gold(self.silver([s for s in S.SILVER_TABLES if s in sources]), names=names)
            self.publish(REPORT_LAYERS["gold"], paths, run_id)
        return tables

    # -- checks --------------------------------------------------------
    @staticmethod
    def silver_report(silver: dict[str, DataFrame]) -> DataFrame:
        return union_all([run_checks(m, silver[m], checks) for m, checks in SILVER_CHECKS.items()])

    @staticmethod
    def gold_report(gold: dict[str, DataFrame]) -> DataFrame:
        return union_all([run_checks(m, gold[m], checks) for m, checks in GOLD_CHECKS.items()])

    @staticmethod
    def key_report(silver: dict[str, DataFrame]) -> DataFrame:
        return union_all([key_repeats(m, silver[m], k) for m, k in SILVER_KEYS.items() if m in silver])

    # -- whole refresh -------------------------------------------------
    def refresh(self, gate: bool = True) -> DataFrame:
        """Bronze -> silver -> silver checks -> gold -> gold checks; returns all check rows.

        Nothing is published before all tables and reports are written, so an
        error leaves the published tables as they were. Gold is published
        only if the fact has exactly as many rows as silver sales and, with
        ``gate``, no silver check fails; otherwise the published gold stays.
        The outcome and its reason are recorded either way.
        """
        run_id, paths, silver = self.stage_silver()
        silver_rows = self.wh.stage_and_read("reports", "silver_checks", self.silver_report(silver), run_id)[1]
        _, gold_paths, gold = self.stage_gold(silver, run_id)
        gold_rows = self.wh.stage_and_read("reports", "gold_checks", self.gold_report(gold), run_id)[1]
        reasons = []
        fact_rows, sales_rows = gold["fact_sales"].count(), silver["crm_sales_details"].count()
        if fact_rows != sales_rows:
            reasons.append(f"fact_sales has {fact_rows} rows but silver sales has {sales_rows}")
        failing = silver_rows.where(F.col("failures") > 0).count()
        if gate and failing:
            reasons.append(f"{failing} silver checks fail")
        layers = {"silver": paths} if reasons else {"silver": paths, "gold": gold_paths}
        self.wh.publish_layers(layers, self.snapshot(), run_id)
        storage.write_json_atomic(self.spark, f"{self._outcomes()}/{run_id}.json", {"gold_published": not reasons, "reasons": reasons})
        return silver_rows.unionByName(gold_rows)

    def _outcomes(self) -> str:
        return self.wh.path("reports", "refreshes")

    def last_refresh(self) -> dict | None:
        """Whether the newest refresh published gold, and the reasons if it didn't."""
        names = sorted(n for n in storage.list_names(self.spark, self._outcomes()) if n.endswith(".json"))
        return storage.read_json(self.spark, f"{self._outcomes()}/{names[-1]}") if names else None

    # -- new landing files ----------------------------------------------
    def refresh_from_landing(self) -> DataFrame:
        """Load the new landing files, rebuild silver from bronze with them, and count what changed in each table.

        The changes are those since the last such refresh, or since bronze as
        given. Which loads the published silver holds is recorded in the same
        step that publishes it, so the rows of a refresh that stopped midway
        show up as changes in the next one.
        """
        loader = self.loader()
        loader.load(read_landing(self.spark, self.source_dir), read_ledger(self.spark, self.source_dir))
        known = set(loader.batches())
        earlier = WarehouseBuild(self.spark, self.source_dir, self.as_of, [b for b in self.wh.note("silver_loads") or [] if b in known])
        now = WarehouseBuild(self.spark, self.source_dir, self.as_of, sorted(known))
        before = earlier._built("silver", S.SILVER_TABLES) or {n: earlier.silver_model(n) for n in S.SILVER_TABLES}
        run_id, paths, after = now.stage_silver()
        changes = union_all([row_changes(before[n], after[n]).select(F.lit(n).alias("model"), "*") for n in S.SILVER_TABLES])
        changes = self.wh.stage_and_read("reports", "silver_changes", changes, run_id)[1]
        self.wh.publish_layers({"silver": paths}, now.snapshot(), run_id, {"silver_loads": now.loads})
        return changes
