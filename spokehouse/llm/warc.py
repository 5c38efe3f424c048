"""Web archives: writing captures as WARC files, and reading their records back as one row a capture.

A capture is a transaction of three records: the request, the response (or a
revisit of an earlier equal one) and metadata. The latter two name the request
as the record that they are concurrent to, which is how readers join them.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from spokehouse.llm.common import written

#: Payloads of fewer bytes are always stored, as a revisit record would save nothing.
MIN_REVISIT_BYTES = 0
#: Captures in one file, which a task reads as a whole.
FILE_CAPTURES = 2000
DATE = "2024-01-01T00:00:00Z"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@F.pandas_udf(StringType())
def payload_digest(payload: pd.Series) -> pd.Series:
    """The SHA-1 of a text's UTF-8 bytes in base32."""
    return payload.map(lambda text: _digest(text.encode()))


def _record(kind: str, record_id: Column, headers: dict[str, Column], block: Column) -> Column:
    """One record but for its last line break."""
    fields = {"WARC-Type": F.lit(kind), "WARC-Record-ID": record_id, "WARC-Date": F.lit(DATE), **headers, "Content-Length": F.octet_length(block).cast("string")}
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]  # a null header is left out
    return F.concat(F.lit("WARC/1.1\r\n"), F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), block, F.lit("\r\n"))


def write(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Writes a request, a response or revisit, and a metadata record for each row of ``page_id``, ``url`` and ``html``.

    Of rows with equal payloads, the one with the smallest page_id is the
    response. A null page counts as empty. Repeated rows are captures of their own.
    """
    rows = pages.select("page_id", F.regexp_replace("url", r"\s", "%20").alias("url"), F.coalesce("html", F.lit("")).alias("payload"))
    rows = rows.withColumns({"digest": payload_digest("payload"), "n": F.octet_length("payload"), "id": F.monotonically_increasing_id()})
    # Rows are written once, so that both uses see the same ids.
    rows = written(rows)
    keys = rows.select("id", "page_id", "digest", "n")
    first = keys.where(F.col("n") >= min_revisit_bytes).groupBy("digest").agg(F.min(F.struct(F.col("page_id").isNull(), "page_id", "id")).alias("first"))
    revisits = keys.join(first, "digest").where("n >= 0 AND id <> first.id").select("id", F.col("first.id").alias("of"), F.col("first.page_id").alias("of_page"))
    # As a file of known size, a short list of revisits goes to the payloads instead of the other way round.
    rows = rows.join(written(revisits), "id", "left")

    urn = lambda part, number: F.concat(F.lit(f"<urn:capture:{part}:"), number.cast("string"), F.lit(">"))
    request, main, again = urn("request", F.col("id")), urn("response", F.col("id")), F.col("of").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("n").cast("string"), F.lit("\r\n\r\n"))
    target = {"WARC-Target-URI": F.col("url")}
    joined = target | {"WARC-Concurrent-To": request}
    payload = joined | {"WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")), "Content-Type": F.lit("application/http; msgtype=response")}
    profile = {"WARC-Profile": F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), "WARC-Refers-To": urn("response", F.col("of"))}
    fields = F.concat_ws("\r\n", F.concat(F.lit("page-id: "), F.col("page_id").cast("string")), F.concat(F.lit("refers-to-page: "), F.col("of_page").cast("string")), F.lit(""))
    records = F.concat_ws(
        "\r\n",
        _record("request", request, target | {"Content-Type": F.lit("application/http; msgtype=request")}, F.lit("GET / HTTP/1.1\r\n\r\n")),
        F.when(again, _record("revisit", main, payload | profile, http)).otherwise(_record("response", main, payload, F.concat(http, F.col("payload")))),
        _record("metadata", urn("metadata", F.col("id")), joined | {"Content-Type": F.lit("application/warc-fields")}, fields),
    )
    # A text file whose lines are separated by CRLF gives each record its last line break.
    rows.select(records).write.option("lineSep", "\r\n").option("maxRecordsPerFile", FILE_CAPTURES).option("compression", "gzip").text(folder)


def _inflated(data: bytes) -> bytes:
    """A file's bytes, whether plain, compressed as a whole or record by record."""
    parts = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        parts.append(member.decompress(data))
        data = member.unused_data
    return b"".join(parts) or data


def records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers (names in lower case) and the block of each record in an archive file."""
    data, at = _inflated(data), 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        at = end + 4 + int(headers["content-length"])
        yield headers, data[end + 4 : at]


def read(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row for each capture in the archives of a folder: ``request``, ``response`` and ``metadata``, each with its fields.

    A capture without one of them has null there. A response's ``payload_bytes`` and ``digest`` are those of the payload
    that was read, whatever its headers say. Without ``payloads``, those of responses are measured and then left out, so
    that they needn't be shuffled. Files are read whole, so they should hold some ten megabytes each.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["warc-type", "warc-record-id", "warc-concurrent-to", "warc-target-uri", "warc-payload-digest", "warc-refers-to"]
        for batch in batches:
            for data in batch["content"]:
                rows = []
                for headers, block in records(data):
                    http, payload = {}, block
                    if headers.get("content-type", "").startswith("application/http"):
                        head, _, payload = block.partition(b"\r\n\r\n")
                        http = dict(line.partition(":")[::2] for line in head.decode("utf-8", "replace").lower().split("\r\n")[1:])
                    n = int(http.get("content-length", len(payload)))
                    if headers.get("warc-type") == "response":
                        # A revisit has only its headers to tell; here they may differ from what is left of the payload.
                        n, headers["warc-payload-digest"] = len(payload), "sha1:" + _digest(payload)
                        payload = payload if payloads else None
                    rows.append([*map(headers.get, names), n, payload])
                yield pd.DataFrame(rows, columns=["type", "record_id", "concurrent_to", "url", "digest", "refers_to", "payload_bytes", "payload"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    schema = "type string, record_id string, concurrent_to string, url string, digest string, refers_to string, payload_bytes long, payload binary"
    found = files.mapInPandas(run, schema)
    record = F.struct("record_id", "type", "url", "digest", "refers_to", "payload_bytes", "payload")
    part = lambda *types: F.max(F.when(F.col("type").isin(*types), record))
    capture = F.coalesce("concurrent_to", "record_id").alias("capture")
    return found.groupBy(capture).agg(part("request").alias("request"), part("response", "revisit").alias("response"), part("metadata").alias("metadata"))


def archived(pages: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Writes the pages into a new sub-folder of ``folder`` and reads the captures back."""
    path = f"{folder}/warc-{uuid.uuid4().hex}"
    write(pages, path)
    return read(pages.sparkSession, path, payloads)
