"""Landing CSV files: routing, header checks, typed parsing and type violations.

Landing files arrive as lines: (folder, file_name, modified_at, line_no,
line), line 1 being the header. A file is one (folder, file_name,
modified_at): the same name may land several times with other content.

Parsing stays inside Spark's expression engine: a line is split on commas
outside double quotes with one regular expression, quotes are removed with
array functions, and header names are matched to the bronze schema once a
file. Headers, one row a file, go to the data lines instead of the other way
round, so the lines of a large file stay spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokehouse.sources.schemas import BRONZE_SCHEMAS, NA_TOKENS, ROUTES, text_limit

FILE_KEY = ["folder", "file_name", "modified_at"]

# A comma followed by an even number of double quotes up to the end of the
# line, i.e. a comma outside quoted fields.
FIELD_SEPARATOR = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'

# A line whose quotes stand only around whole fields, without commas or quotes inside.
PLAIN_LINE = r'^(?:"[^",]*+"|[^",]*+)(?:,(?:"[^",]*+"|[^",]*+))*+\z'

# Text patterns a field must match to be stored in a column of each type.
INTEGER_TEXT = r"^[+-]?[0-9]+(\.0+)?\z"
SHORT_INTEGER_TEXT = r"^[0-9]{1,9}\z"  # in the range of every integer type
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?\z"

INT_RANGE = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


def target_table(file_name: Column) -> Column:
    """The bronze table a file is routed to by the prefix before its last '_'."""
    prefix = F.regexp_extract(file_name, r"^(.*)_[^_]*$", 1)
    out = None
    for p, table in ROUTES.items():
        out = F.when(prefix == p, F.lit(table)) if out is None else out.when(prefix == p, F.lit(table))
    return out


def _target(lines: DataFrame) -> Column:
    """The bronze table of each line's file: that in a column ``target_table``, or else the one its name is routed to."""
    return F.col("target_table") if "target_table" in lines.columns else target_table(F.col("file_name"))


def unquote(f: Column) -> Column:
    """A CSV field without surrounding double quotes, with "" read as a quote."""
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.substring(f, F.lit(2), F.length(f) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)


def split_fields(line: Column) -> Column:
    """Fields of a CSV line: split on commas outside quotes, quotes removed."""
    plain = F.split(F.replace(line, F.lit('"'), F.lit("")), ",", -1)
    return F.when(line.rlike(PLAIN_LINE), plain).otherwise(F.transform(F.split(line, FIELD_SEPARATOR, -1), unquote))


def is_na(value: Column) -> Column:
    """True for a whole field that reads as NULL."""
    return value.isin(*NA_TOKENS)


def _column_types(table: Column) -> Column:
    """Name, type and greatest text length of the bronze columns of ``table``, in schema order (NULL if unknown)."""
    out = None
    for t, schema in BRONZE_SCHEMAS.items():
        cols = F.array(*[
            F.struct(F.lit(f.name).alias("name"), F.lit(f.dataType.simpleString()).alias("dtype"), F.lit(text_limit(f.name)).alias("size"))
            for f in schema.fields])
        out = F.when(table == t, cols) if out is None else out.when(table == t, cols)
    return out


def schema_columns(table: Column) -> Column:
    """The bronze column names of ``table``, in schema order (NULL if unknown)."""
    return F.transform(_column_types(table), lambda c: c["name"])


def landing_files(lines: DataFrame, key: list[str] = FILE_KEY) -> DataFrame:
    """One row per landing file: key, target table and number of data lines."""
    given = [c for c in lines.columns if c == "target_table"]
    files = lines.groupBy(*key, *given).agg(F.count_if(F.col("line_no") > 1).alias("data_lines"))
    return files.withColumn("target_table", _target(files))


def pending_landing_files(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files the next load would read: names not in the ledger, with their routing.

    first_version marks the earliest-modified file of each name; a later one
    loads only when every earlier one fails. The window runs over files, one
    row each, not over lines.
    """
    files = landing_files(lines)
    names = ledger.where(F.col("file_name").isNotNull()).select(F.col("file_name").alias("_ln")).distinct()
    pending = files.join(names, F.col("file_name") == F.col("_ln"), "left_anti")
    first = F.min("modified_at").over(Window.partitionBy("file_name"))
    return pending.select(
        *FILE_KEY, "target_table", (F.col("modified_at") == first).alias("first_version"),
        F.col("data_lines").cast("long").alias("data_lines"),
    )


def headers(lines: DataFrame, key: list[str] = FILE_KEY) -> DataFrame:
    """Per file: target table, header names (lower-cased, spaces kept), and ``places``: where each bronze column stands (NULL if absent)."""
    found = lines.where(F.col("line_no") == 1).select(
        *key, F.transform(split_fields(F.col("line")), lambda n: F.lower(n)).alias("header"), _target(lines).alias("target_table"))
    place = lambda c: F.nullif(F.array_position("header", c), F.lit(0)).cast("int") - 1
    return found.withColumn("places", F.transform(schema_columns(F.col("target_table")), place))


def header_check(lines: DataFrame, key: list[str] = FILE_KEY) -> DataFrame:
    """Per file: schema columns missing from the header, extra names, reordering.

    A file routed to no bronze table has no schema to compare with: its
    lists and ``reordered`` are NULL and it never matches.
    """
    files = landing_files(lines, key).select(*key, "target_table")
    h = headers(lines, key).drop("target_table")
    df = files.join(h, key, "left").withColumn("_schema", schema_columns(F.col("target_table")))
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    schema = F.col("_schema")
    missing = F.filter(schema, lambda c: ~F.array_contains(header, c))
    extra = F.filter(header, lambda n: ~F.array_contains(schema, n))
    in_header_order = F.filter(header, lambda n: F.array_contains(schema, n))
    in_schema_order = F.filter(schema, lambda c: F.array_contains(header, c))
    known = F.col("target_table").isNotNull()
    return df.select(
        *key, "target_table",
        F.when(known, missing).alias("missing"), F.when(known, extra).alias("extra"),
        F.when(known, in_header_order != in_schema_order).alias("reordered"),
        (known & (F.size(missing) == 0) & (F.size(extra) == 0)).alias("matches"),
    )


def data_lines(lines: DataFrame, key: list[str] = FILE_KEY) -> DataFrame:
    """Data lines with their file's target table and the text of each bronze column as ``values``.

    Columns are matched by header name, so their order in the file does not
    matter; a column missing from the header is NULL and NA tokens are NULL.
    ``too_long`` is the line itself if it has more fields than the header.
    """
    body = lines.where(F.col("line_no") > 1).select(*key, "line_no", "line",
                                                    split_fields(F.col("line")).alias("fields"))
    field = lambda place: F.get("fields", place)
    return body.join(F.broadcast(headers(lines, key)), key).select(
        *key, "line_no", "target_table", F.when(F.size("fields") > F.size("header"), F.col("line")).alias("too_long"),
        F.transform("places", lambda p: F.when(~is_na(field(p)), field(p))).alias("values"))


def fits(value: Column, dtype: Column, limit: Column) -> Column:
    """True when a (non-NA) text value can be stored in a bronze column of the type named ``dtype``, or of ``limit`` characters."""
    number, day = value.try_cast("decimal(38,10)"), F.substring(value, 1, 10)
    in_range = F.when(dtype == "int", number.between(*INT_RANGE["int"])).otherwise(number.between(*INT_RANGE["bigint"]))
    is_day = F.try_to_date(day, "yyyy-MM-dd").isNotNull()
    return (
        F.when(dtype == "string", F.length(value) <= limit)
        .when(dtype.isin(*INT_RANGE), value.rlike(SHORT_INTEGER_TEXT) | value.rlike(INTEGER_TEXT) & number.isNotNull() & in_range)
        .when(dtype == "double", value.rlike(DECIMAL_TEXT))
        .when(dtype == "date", value.rlike(DATE_TEXT) & is_day)
        .otherwise(value.rlike(TIMESTAMP_TEXT) & is_day & F.try_to_timestamp(F.replace(value, F.lit("T"), F.lit(" "))).isNotNull())
    )


def typed_value(value: Column, dtype: T.DataType) -> Column:
    """A fitting text value cast to its bronze type; NULL, or the text itself, for one that doesn't fit.

    Values of files that fail are read, too, before these files are left out.
    """
    name = dtype.simpleString()
    if name in INT_RANGE:
        return value.try_cast("decimal(38,10)").try_cast(name)
    if name == "double":
        return value.try_cast("double")
    if name == "date":
        return F.try_to_date(value, "yyyy-MM-dd")
    if name == "timestamp_ntz":
        return F.try_to_timestamp(F.replace(value, F.lit("T"), F.lit(" "))).cast("timestamp_ntz")
    return value


def type_violations(lines: DataFrame, parsed: DataFrame | None = None, key: list[str] = FILE_KEY) -> DataFrame:
    """Every field that cannot be stored in its bronze column, with its line.

    A line with more fields than its header is one violation with a NULL
    column name and the whole line as value. Fields under names that are not
    schema columns are not checked; NA tokens are NULL and always fit.
    """
    d = (parsed if parsed is not None else data_lines(lines, key)).where(F.col("target_table").isNotNull())
    too_long = d.where(F.col("too_long").isNotNull()).select(
        *key, "line_no", F.lit(None).cast("string").alias("column_name"), F.col("too_long").alias("value"))
    # Values are checked one by one, with one rule a type: rules for whole lines would be too much code to be compiled.
    cells = F.explode(F.arrays_zip(_column_types(F.col("target_table")).alias("type"), F.col("values").alias("value")))
    bad = d.where(F.col("too_long").isNull()).select(*key, "line_no", cells.alias("c")).where(
        F.col("c.value").isNotNull() & ~fits(F.col("c.value"), F.col("c.type.dtype"), F.col("c.type.size")))
    return too_long.unionByName(bad.select(*key, "line_no", F.col("c.type.name").alias("column_name"), "c.value"))


def typed_rows(parsed: DataFrame, table: str, key: list[str] = FILE_KEY) -> DataFrame:
    """Data lines of files routed to ``table`` as typed bronze rows, plus the file key."""
    cols = [typed_value(F.get("values", F.lit(i)), f.dataType).alias(f.name) for i, f in enumerate(BRONZE_SCHEMAS[table].fields)]
    return parsed.where(F.col("target_table") == table).select(*key, "line_no", *cols)


def file_validity(lines: DataFrame, parsed: DataFrame | None = None, key: list[str] = FILE_KEY) -> DataFrame:
    """Per landing file: whether it parses cleanly into its bronze table.

    A file fails when it has no target table, an unknown header name, a line
    with more fields than the header, a value its column cannot store, or a
    quote that is never closed.
    """
    checked = header_check(lines, key).select(*key, "target_table", "extra")
    bad_files = type_violations(lines, parsed, key).select(*key)
    if "unclosed" in lines.columns:
        bad_files = bad_files.union(lines.where("unclosed").select(*key))
    bad_files = bad_files.distinct().withColumn("_bad", F.lit(True))
    out = checked.join(bad_files, key, "left")
    valid = F.col("target_table").isNotNull() & (F.size("extra") == 0) & F.col("_bad").isNull()
    return out.select(*key, valid.alias("valid"))


#: Lines whose quotes are scanned by one task.
SCAN_LINES = 1 << 16


def records(lines: DataFrame, key: list[str] = FILE_KEY) -> DataFrame:
    """Whole CSV records, as lines that may hold line breaks, from the lines of files split at every line feed.

    A line belongs to the record before it if an odd number of quotes stand
    before it in its file. Files are scanned in stretches of lines, however
    large they are. Each stretch is summed up by what it does to either state
    of the quotes, and the sums give the state in which each stretch begins.

    The first record with text is number 1; others keep their distance from
    it. A carriage return that ends a record is removed, and empty records are
    left out. A file whose last quote is never closed keeps its lines as they
    are, marked ``unclosed``.
    """
    stretch = [*key, "_stretch"]
    text = F.regexp_replace("line", r"\r\z", "") != ""
    odd = F.pmod(F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit(""))), F.lit(2)).cast("long")
    rows = lines.select(*key, "line_no", "line", odd.alias("_odd"), F.floor(F.col("line_no") / SCAN_LINES).alias("_stretch"))
    order = Window.partitionBy(*stretch).orderBy("line_no")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inside", F.pmod(F.coalesce(F.sum("_odd").over(earlier), F.lit(0)), F.lit(2)))
    # The last record of a stretch begins at one line if the stretch begins outside quotes, and at another one if inside.
    sums = rows.groupBy(*stretch).agg(
        F.sum("_odd").alias("_odds"), F.min(F.when(text, F.col("line_no"))).alias("_text"),
        *[F.max(F.when(F.col("_inside") == i, F.col("line_no"))).alias(f"_start{i}") for i in (0, 1)])
    by_file = Window.partitionBy(*key)
    before = by_file.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_begins", F.pmod(F.coalesce(F.sum("_odds").over(before), F.lit(0)), F.lit(2)))
    start = F.when(F.col("_begins") == 0, F.col("_start0")).otherwise(F.col("_start1"))
    states = sums.select(
        *[F.col(c).alias(f"_k_{c}") for c in stretch], "_begins", F.max(start).over(before).alias("_open_since"),
        F.min("_text").over(by_file).alias("_first"), (F.sum("_odds").over(by_file) % 2 == 1).alias("unclosed"))
    same = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in stretch]
    rows = rows.join(F.broadcast(states), same).where(F.col("_first").isNotNull())
    begins = F.col("unclosed") | (F.col("_inside") == F.col("_begins"))
    own_start = F.last(F.when(begins, F.col("line_no")), ignorenulls=True).over(order)
    rows = rows.withColumn("_record", F.coalesce(own_start, F.col("_open_since")))
    # Most records are one line, which nothing needs to be joined to.
    alone = F.col("unclosed") | begins & (F.col("_odd") == 0)
    number = (F.col("_record") - F.col("_first") + 1).cast("int").alias("line_no")
    single = rows.where(alone).select(*key, number, "line", "unclosed")
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    joined = rows.where(~alone).groupBy(*key, "_record", "_first").agg(F.array_join(F.transform(parts, lambda p: p["line"]), "\n").alias("line"))
    out = single.unionByName(joined.select(*key, number, "line", F.lit(False).alias("unclosed")))
    return out.withColumn("line", F.regexp_replace("line", r"\r\z", "")).where("line <> ''")


def lines_from_content(files: DataFrame, key: list[str] = FILE_KEY) -> DataFrame:
    """Lines of files that are given whole, in a column ``content``, split at every line feed."""
    lines = files.select(*key, F.posexplode(F.split("content", "\n")).alias("_pos", "line"))
    return lines.select(*key, (F.col("_pos") + 1).alias("line_no"), "line")


def lines_from_text(text: DataFrame) -> DataFrame:
    """Landing lines from a text scan of CSV files that carries Spark's file metadata.

    ``text`` has the text source's ``value`` column and ``_metadata``. Each
    file split is read by its own task, in order, so a line's number is its
    position within its split plus the lines of the file's earlier splits.
    Positions come from ``monotonically_increasing_id`` (increasing within a
    task), offsets from one row per split, so no file is gathered into a
    single task however large it is.
    """
    t = text.select(
        F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_modification_time").alias("_time"),
        F.monotonically_increasing_id().alias("_pos"), F.col("value").alias("line"))
    splits = t.groupBy("_path", "_block", "file_name", "_time").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # What is the same for a whole file is worked out here, once a split.
    offsets = splits.select(
        "_path", "_block", "file_name",
        F.regexp_extract("_path", r"([^/]+)/[^/]+$", 1).alias("folder"),
        F.col("_time").cast("timestamp_ntz").alias("modified_at"),
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    numbered = t.drop("file_name", "_time").join(F.broadcast(offsets), ["_path", "_block"])
    return numbered.select("folder", "file_name", "modified_at", (F.col("_offset") + F.col("_pos")).cast("int").alias("line_no"), "line")


def read_landing_folder(spark, path: str) -> DataFrame:
    """CSV files under ``path`` (one folder per source system) as lines, split at every line feed; see :func:`records`."""
    text = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").text(path, lineSep="\n")
    return lines_from_text(text.select("value", "_metadata"))
