"""CSV records that hold line breaks, and files that arrive out of order, against plain-Python readings."""

import csv
import datetime as dt
import os
import random
from io import StringIO

import pytest

import landing_reference as ref
from spokehouse.plans.ingest import ArrivalLoader
from spokehouse.sources import landing
from spokehouse.sources.bronze import read_ledger
from spokehouse.sources.schemas import BRONZE_SCHEMAS
from spokehouse.streaming.jobs import stream_late_landing_files

T0 = dt.datetime(2013, 1, 1, 8, 0, 0)


def _read(content):
    """Records of a file that isn't empty, or None if a quote stays open."""
    if content.count('"') % 2:
        return None
    return [row for row in csv.reader(StringIO(content, newline="")) if row]


@pytest.mark.parametrize("stretch", [1 << 16, 3])
def test_records_match_python_csv(spark, monkeypatch, stretch):
    # Made-up files with quoted line breaks, commas and quotes; short stretches make records cross several of them.
    monkeypatch.setattr(landing, "SCAN_LINES", stretch)
    rng = random.Random(4)
    fields = ["a", "", 'x""y', "1\n2", "\r\n", ",", "\n\n\n\n\n\n\n", "é"]
    files = []
    for i in range(60):
        end = rng.choice(["\n", "\r\n"])
        rows = [",".join(f'"{rng.choice(fields)}"' if rng.random() < 0.5 else rng.choice("abc") for _ in range(3)) for _ in range(rng.randint(0, 12))]
        content = end * rng.choice([0, 0, 2]) + end.join(rows) + rng.choice(["", end])
        files.append(("f", f"n_{i}", T0, content + ('"open\nx' if i % 10 == 0 else "")))
    df = spark.createDataFrame(files, "folder string, file_name string, modified_at timestamp_ntz, content string")
    found = landing.records(landing.lines_from_content(df)).select("*", landing.split_fields(landing.F.col("line")).alias("fields"))
    got = {}
    for r in sorted(found.collect(), key=lambda r: r["line_no"]):
        got.setdefault(r["file_name"], []).append(r)
    for _, name, _, content in files:
        rows, expected = got.get(name, []), _read(content)
        assert [r["unclosed"] for r in rows] == [expected is None] * len(rows)
        if expected is not None:
            assert [r["fields"] for r in rows] == expected
            assert not rows or rows[0]["line_no"] == 1


def _expected(arrivals, ledger):
    loaded, newest, out = set(), {}, {}
    for r in sorted(arrivals, key=lambda r: r["arrival_no"]):
        name, table, rows = r["file_name"], ref.route(r["file_name"]), _read(r["content"])
        good = bool(table and rows)
        if good:
            types = {f.name: f.dataType.simpleString() for f in BRONZE_SCHEMAS[table].fields}
            header = [h.lower() for h in rows[0]]
            good = set(header) <= set(types) and all(
                len(row) <= len(header) and all(v in ref.NA_TOKENS or ref.fits(v, c, types[c]) for c, v in zip(header, row)) for row in rows[1:])
        status = "ledger" if name in ledger else "repeat" if name in loaded else "loaded" if good else "failed"
        if status == "loaded":
            loaded.add(name)
        late = name in newest and newest[name] > r["modified_at"]
        newest[name] = max(newest.get(name, r["modified_at"]), r["modified_at"])
        out[r["arrival_no"]] = (table, status, late, len(rows) - 1 if status == "loaded" else 0)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_arrivals_load_in_order_whatever_the_batches(spark, scratch_dir, scale):
    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    table = spark.read.parquet(f"{source}/landing_arrivals.parquet")
    ledger = read_ledger(spark, source)
    expected = _expected([r.asDict() for r in table.collect()], {r[0] for r in ledger.collect()})
    assert {status for _, status, _, _ in expected.values()} >= {"loaded", "repeat", "failed"}

    def found(df):
        return {r["arrival_no"]: (r["target_table"], r["status"], r["late"], r["rows_loaded"]) for r in df.collect()}

    assert found(stream_late_landing_files(spark, source)) == expected
    # The same arrivals in three batches, the second of which runs twice.
    last = max(expected)
    loader = ArrivalLoader(spark, scratch_dir)
    for low, high in [(0, last // 3), (last // 3, last // 2), (last // 3, last // 2), (last // 2, last)]:
        ArrivalLoader(spark, scratch_dir).load_arrivals(table.where(f"arrival_no > {low} AND arrival_no <= {high}"), ledger)
    assert found(loader.load_log()) == expected
    rows = {t: sum(n for table, _, _, n in expected.values() if table == t) for t in BRONZE_SCHEMAS}
    assert {t: loader.table(t).count() for t in BRONZE_SCHEMAS} == rows
    names = [r["file_name"] for r in loader.ledger().collect()]
    assert len(names) == len(set(names)) == sum(status == "loaded" for _, status, _, _ in expected.values())
