"""A plain-Python reading of landing files, to check the Spark parsing against."""

import csv
import datetime as dt
import re
from collections import defaultdict

from spokehouse.sources.schemas import BRONZE_SCHEMAS, NA_TOKENS, ROUTES, text_limit


def split(line: str) -> list[str]:
    if line == "":
        return [""]
    return next(csv.reader([line], quotechar='"', doublequote=True))


def route(file_name: str):
    if "_" not in file_name:
        return None
    return ROUTES.get(file_name.rsplit("_", 1)[0])


def _is_date(s: str) -> bool:
    try:
        dt.date.fromisoformat(s[:10])
        return True
    except ValueError:
        return False


def fits(value: str, column: str, dtype: str) -> bool:
    if dtype in ("int", "bigint"):
        if not re.fullmatch(r"[+-]?[0-9]+(\.0+)?", value):
            return False
        n = int(value.split(".")[0])
        bits = 31 if dtype == "int" else 63
        return -(2 ** bits) <= n <= 2 ** bits - 1
    if dtype == "double":
        return re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", value) is not None
    if dtype == "date":
        return re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value) is not None and _is_date(value)
    if dtype == "timestamp_ntz":
        pat = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?"
        if re.fullmatch(pat, value) is None or not _is_date(value):
            return False
        rest = value[11:]
        if rest:
            parts = rest.split(":")
            h, m = int(parts[0]), int(parts[1])
            s = float(parts[2]) if len(parts) > 2 else 0
            return h < 24 and m < 60 and s < 60
        return True
    return len(value) <= text_limit(column)


def files(rows):
    """(folder, file_name, modified_at) -> {line_no: line}."""
    out = defaultdict(dict)
    for r in rows:
        out[(r["folder"], r["file_name"], r["modified_at"])][r["line_no"]] = r["line"]
    return out


def header_check(rows):
    out = {}
    for key, lines in files(rows).items():
        table = route(key[1])
        header = [h.lower() for h in split(lines[1])] if 1 in lines else []
        schema = [f.name for f in BRONZE_SCHEMAS[table].fields] if table else None
        if schema is None:
            out[key] = (table, None, None, None, False)
            continue
        missing = [c for c in schema if c not in header]
        extra = [h for h in header if h not in schema]
        in_header = [h for h in header if h in schema]
        in_schema = [c for c in schema if c in header]
        out[key] = (table, missing, extra, in_header != in_schema, not missing and not extra)
    return out


def violations(rows):
    out = []
    for key, lines in files(rows).items():
        table = route(key[1])
        if table is None or 1 not in lines:
            continue
        header = [h.lower() for h in split(lines[1])]
        types = {f.name: f.dataType.simpleString() for f in BRONZE_SCHEMAS[table].fields}
        for no, line in lines.items():
            if no == 1:
                continue
            fields = split(line)
            if len(fields) > len(header):
                out.append((*key, no, None, line))
                continue
            for c, dtype in types.items():
                if c not in header:
                    continue
                i = header.index(c)
                if i >= len(fields):
                    continue
                v = fields[i]
                if v in NA_TOKENS:
                    continue
                if not fits(v, c, dtype):
                    out.append((*key, no, c, v))
    return out


def load_report(rows, ledger_names):
    checks = header_check(rows)
    bad = {v[:3] for v in violations(rows)}
    by_name = defaultdict(list)
    for key, lines in files(rows).items():
        by_name[key[1]].append((key, len([n for n in lines if n > 1])))
    out = {}
    for name, versions in by_name.items():
        versions.sort(key=lambda kv: kv[0][2])
        loaded = False
        for key, data_lines in versions:
            table, _missing, extra, _r, _m = checks[key]
            if name in ledger_names:
                out[key] = (table, "ledger", 0)
            elif loaded:
                out[key] = (table, "repeat", 0)
            elif table is not None and not extra and key not in bad:
                out[key] = (table, "loaded", data_lines)
                loaded = True
            else:
                out[key] = (table, "failed", 0)
    return out
