"""Reading real landing CSV files into numbered lines, across file splits."""

import datetime as dt
import os

from spokehouse.sources.landing import read_landing_folder


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_lines_are_numbered_across_splits(spark, tmp_path):
    # Made-up extracts for the test; the large one spans many file splits.
    root = tmp_path / "landing"
    big = ["cid,cntry"] + [f"CR-{i},Country {i % 7}" for i in range(20000)]
    _write(root / "source_erp", "LOC_A101_1.csv", big)
    _write(root / "source_crm", "cust_info_1.csv", ["cst_id,cst_key", '1,"CR,1"', "2,CR2"])
    _write(root / "source_crm", "notes.txt", ["not a landing file"])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        lines = read_landing_folder(spark, str(root))
        assert lines.rdd.getNumPartitions() > 4
        rows = {(r["folder"], r["file_name"], r["line_no"]): r["line"] for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = {("source_erp", "LOC_A101_1.csv", i + 1): line for i, line in enumerate(big)}
    expected.update({("source_crm", "cust_info_1.csv", i + 1): line
                     for i, line in enumerate(["cst_id,cst_key", '1,"CR,1"', "2,CR2"])})
    assert rows == expected
    stamps = {r["modified_at"] for r in lines.collect()}
    assert all(isinstance(s, dt.datetime) for s in stamps)


def test_folder_load_and_stream_load_once(spark, tmp_path):
    from spokehouse import jobs
    from spokehouse.streaming.jobs import landing_folder_stream

    # Made-up extracts for the test.
    root = tmp_path / "landing"
    _write(root / "source_erp", "LOC_A101_1.csv", ["CID,CNTRY", "CR-1,DE", "CR-2,US"])
    _write(root / "source_erp", "PX_CAT_G1V2_1.csv", ["id,cat,subcat,maintenance", "AC_BR,Acc,Racks,Yes"])
    report = {r["file_name"]: (r["status"], r["rows_loaded"])
              for r in jobs.bronze_load_folder(spark, str(root), str(tmp_path / "bronze")).collect()}
    assert report == {"LOC_A101_1.csv": ("loaded", 2), "PX_CAT_G1V2_1.csv": ("loaded", 1)}

    def stream():
        return {(r["file_name"], r["status"], r["rows_loaded"]) for r in landing_folder_stream(
            spark, str(root), str(tmp_path / "stream-bronze"), str(tmp_path / "stream-checkpoint"),
            max_files=1).collect()}

    first = stream()
    assert first == {("LOC_A101_1.csv", "loaded", 2), ("PX_CAT_G1V2_1.csv", "loaded", 1)}
    # A new file lands, and a file with a name already loaded lands in another folder.
    _write(root / "source_crm", "cust_info_1.csv", ["cst_id,cst_key", "1,CR1"])
    _write(root / "source_crm_late", "LOC_A101_1.csv", ["cid,cntry", "CR-3,DE"])
    second = stream()
    assert second == first | {("cust_info_1.csv", "loaded", 1), ("LOC_A101_1.csv", "repeat", 0)}
    assert stream() == second
    # A late file: it lands now but carries a modification time a year back.
    late = _write(root / "source_erp", "CUST_AZ12_1.csv", ["cid,bdate,gen", "CR1,1970-01-01,M"])
    year_ago = os.path.getmtime(late) - 365 * 86400
    os.utime(late, (year_ago, year_ago))
    assert stream() == second | {("CUST_AZ12_1.csv", "loaded", 1)}
