"""Landing files: routing, headers, type violations and the exactly-once bronze load."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import landing_reference as ref
from spokehouse import jobs
from spokehouse.plans.ingest import BronzeLoader
from spokehouse.sources.bronze import read_landing, read_ledger

T0 = dt.datetime(2013, 1, 1, 8, 0, 0)


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_header_check_matches_python_reading(spark, source):
    lines = _rows(read_landing(spark, source))
    got = {(r["folder"], r["file_name"], r["modified_at"]): (r["target_table"], r["missing"], r["extra"],
                                                            r["reordered"], r["matches"])
           for r in jobs.landing_header_check(spark, source).collect()}
    assert got == ref.header_check(lines)


def test_type_violations_match_python_reading(spark, source):
    lines = _rows(read_landing(spark, source))
    got = sorted(tuple(r) for r in jobs.bronze_type_violations(spark, source).collect())
    exp = sorted(ref.violations(lines))
    assert [g[:5] for g in got] == [e[:5] for e in exp]
    assert got == exp


def test_bronze_load_report_matches_python_reading(spark, source):
    lines = _rows(read_landing(spark, source))
    ledger = {r["file_name"] for r in read_ledger(spark, source).collect() if r["file_name"] is not None}
    got = {(r["folder"], r["file_name"], r["modified_at"]): (r["target_table"], r["status"], r["rows_loaded"])
           for r in jobs.bronze_load(spark, source).collect()}
    assert got == ref.load_report(lines, ledger)


def test_pending_files_and_ledger_audit(spark, source):
    lines = _rows(read_landing(spark, source))
    ledger = [r["file_name"] for r in read_ledger(spark, source).collect()]
    pending = {(r["folder"], r["file_name"], r["modified_at"]): (r["first_version"], r["data_lines"])
               for r in jobs.pending_landing_files(spark, source).collect()}
    files = ref.files(lines)
    first = {}
    for key in files:
        first[key[1]] = min(first.get(key[1], key[2]), key[2])
    exp = {k: (k[2] == first[k[1]], len([n for n in v if n > 1])) for k, v in files.items() if k[1] not in ledger}
    assert pending == exp
    audit = {r["file_name"]: (r["times_recorded"], r["in_landing"]) for r in jobs.ledger_reconcile(spark, source).collect()}
    names = {k[1] for k in files}
    exp_audit = {}
    for n in set(x for x in ledger if x is not None):
        times = ledger.count(n)
        if times > 1 or n not in names:
            exp_audit[n] = (times, n in names)
    assert audit == exp_audit


def _landing(rows):
    """A landing table from (folder, file_name, minutes after T0, [lines])."""
    out = {"folder": [], "file_name": [], "modified_at": [], "line_no": [], "line": []}
    for folder, name, minutes, lines in rows:
        for i, line in enumerate(lines, start=1):
            out["folder"].append(folder)
            out["file_name"].append(name)
            out["modified_at"].append(T0 + dt.timedelta(minutes=minutes))
            out["line_no"].append(i)
            out["line"].append(line)
    return pa.table(out, schema=pa.schema([
        ("folder", pa.string()), ("file_name", pa.string()), ("modified_at", pa.timestamp("us")),
        ("line_no", pa.int32()), ("line", pa.string())]))


# Made-up landing files for the test: each exercises one rule of the load.
EDGE_FILES = [
    # Upper-case header in another order; a quoted field with a comma and doubled quotes; NA tokens.
    ("source_erp", "LOC_A101_1.csv", 1, ["CNTRY,CID", '"Bonn, ""DE""",CR-1', "NA,CR-2", '"",CR-3']),
    # An integer written 11.0, a missing column (cst_gndr) and a trailing field left out.
    ("source_crm", "cust_info_1.csv", 2, ["cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_create_date",
                                          "11.0,CR11, Ann ,Lee,M,2012-03-04", "12,CR12,Bo,Ng"]),
    # Header only.
    ("source_erp", "PX_CAT_G1V2_1.csv", 3, ["id,cat,subcat,maintenance"]),
    # An over-long maintenance value: the file fails and writes nothing.
    ("source_erp", "PX_CAT_G1V2_2.csv", 4, ["id,cat,subcat,maintenance", "AC_BR,Acc,Racks,Yes please always"]),
    # An extra column fails the file.
    ("source_erp", "CUST_AZ12_1.csv", 5, ["cid,bdate,gen,extra", "NASCR1,1970-01-01,M,x"]),
    # The same name lands twice: the first fails (more fields than header), the second loads.
    ("source_erp", "CUST_AZ12_2.csv", 6, ["cid,bdate,gen", "CR7,1970-01-01,F,oops"]),
    ("source_erp", "CUST_AZ12_2.csv", 7, ["cid,bdate,gen", "CR7,1970-02-30,F"]),
    ("source_erp", "CUST_AZ12_2.csv", 8, ["cid,bdate,gen", "CR7,1970-02-28,F"]),
    # New content under a name that already loaded is a repeat.
    ("source_erp", "CUST_AZ12_2.csv", 9, ["cid,bdate,gen", "CR8,1971-01-01,M"]),
    # A name in the ledger is skipped.
    ("source_crm", "prd_info_9.csv", 10, ["prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt",
                                          "1,CO-RF-FR-R92B-58,Frame,12.5,R ,2011-07-01,"]),
    # A prefix no bronze table takes.
    ("source_crm", "unknown_1.csv", 11, ["a,b", "1,2"]),
]


@pytest.fixture()
def edge_source(tmp_path):
    pq.write_table(_landing(EDGE_FILES), tmp_path / "landing_lines.parquet")
    pq.write_table(pa.table({"file_name": ["prd_info_9.csv", "prd_info_9.csv"]}), tmp_path / "processed_files.parquet")
    return str(tmp_path)


def test_load_statuses_on_edge_files(spark, edge_source):
    report = {(r["file_name"], r["modified_at"]): (r["status"], r["rows_loaded"])
              for r in jobs.bronze_load(spark, edge_source).collect()}

    def at(minutes):
        return T0 + dt.timedelta(minutes=minutes)

    assert report == {
        ("LOC_A101_1.csv", at(1)): ("loaded", 3),
        ("cust_info_1.csv", at(2)): ("loaded", 2),
        ("PX_CAT_G1V2_1.csv", at(3)): ("loaded", 0),
        ("PX_CAT_G1V2_2.csv", at(4)): ("failed", 0),
        ("CUST_AZ12_1.csv", at(5)): ("failed", 0),
        ("CUST_AZ12_2.csv", at(6)): ("failed", 0),
        ("CUST_AZ12_2.csv", at(7)): ("failed", 0),
        ("CUST_AZ12_2.csv", at(8)): ("loaded", 1),
        ("CUST_AZ12_2.csv", at(9)): ("repeat", 0),
        ("prd_info_9.csv", at(10)): ("ledger", 0),
        ("unknown_1.csv", at(11)): ("failed", 0),
    }


def test_typed_rows_and_rerun_adds_nothing(spark, edge_source, tmp_path):
    lines = read_landing(spark, edge_source)
    ledger = read_ledger(spark, edge_source)
    loader = BronzeLoader(spark, str(tmp_path / "bronze"))
    loader.load(lines, ledger)
    loader.load(lines, ledger)
    loc = sorted((r["cid"], r["cntry"]) for r in loader.table("erp_loc_a101").collect())
    assert loc == [("CR-1", 'Bonn, "DE"'), ("CR-2", None), ("CR-3", None)]
    cust = sorted(tuple(r) for r in loader.table("crm_cust_info").collect())
    assert cust == [(11, "CR11", " Ann ", "Lee", "M", None, dt.date(2012, 3, 4)),
                    (12, "CR12", "Bo", "Ng", None, None, None)]
    az = [tuple(r) for r in loader.table("erp_cust_az12").collect()]
    assert az == [("CR7", dt.date(1970, 2, 28), "F")]
    assert loader.table("erp_px_cat_g1v2").count() == 0
    names = sorted(r["file_name"] for r in loader.ledger().collect())
    assert names == ["CUST_AZ12_2.csv", "LOC_A101_1.csv", "PX_CAT_G1V2_1.csv", "cust_info_1.csv"]


def test_load_matches_python_reading_on_edge_files(spark, edge_source):
    lines = _rows(read_landing(spark, edge_source))
    checks = {(r["folder"], r["file_name"], r["modified_at"]): (r["target_table"], r["missing"], r["extra"],
                                                               r["reordered"], r["matches"])
              for r in jobs.landing_header_check(spark, edge_source).collect()}
    assert checks == ref.header_check(lines)
    got = {(r["folder"], r["file_name"], r["modified_at"]): (r["target_table"], r["status"], r["rows_loaded"])
           for r in jobs.bronze_load(spark, edge_source).collect()}
    assert got == ref.load_report(lines, {"prd_info_9.csv"})
    vio = sorted(tuple(r) for r in jobs.bronze_type_violations(spark, edge_source).collect())
    assert vio == sorted(ref.violations(lines))
