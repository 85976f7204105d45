"""WARC archives: write crawled pages, read records, assemble captures.

Spark's text source writes and reads the files, so they can lie in any store
that Spark reaches.  Each file is one gzip stream, which one task reads from
its start, so a payload may hold the text that begins a record.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.frames import stored

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_MARK = "WARC/1."
RECORD = ("record_id string, type string, uri string, concurrent_to string, refers_to string, "
          "fields map<string,string>, payload binary, payload_bytes long, payload_digest string")


def base32_sha1(payload: F.Column) -> F.Column:
    """The SHA-1 of a binary column in upper-case base32."""
    digest = F.sha1(payload)
    groups = [F.conv(F.substring(digest, 5 * i + 1, 5), 16, 10).cast("int") for i in range(8)]
    return F.concat(*[F.substring(F.lit(_BASE32), F.shiftright(g, shift).bitwiseAND(31) + 1, F.lit(1))
                      for g in groups for shift in (15, 10, 5, 0)])


def _record_id(kind: str, row: F.Column) -> F.Column:
    digest = F.md5(F.concat(F.lit(kind), row.cast("string")).cast("binary"))
    parts = [F.substring(digest, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(headers: dict[str, F.Column], content: F.Column) -> F.Column:
    """One record without its last line feed, which the text writer adds; null headers are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) for name, value in headers.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(content).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(F.lit("WARC/1.1\r\n"), *[F.coalesce(x, F.lit("")) for x in lines], length, content, F.lit("\r\n\r"))


def write_archives(pages: DataFrame, path: str, date: str, page_id: str = "page_id", url: str = "url",
                   html: str = "html", least_bytes: int = 0) -> None:
    """Write a request, a response and a metadata record for every page.

    Of the pages with equal payloads of at least ``least_bytes`` bytes the one
    with the smallest id is the response; the others become revisit records
    that name it and hold no payload.  A null page is an empty payload, a null
    URL is left out, a null id counts as the largest.  Rows that repeat an id
    are records of their own.  ``date`` is the capture time in ISO form.
    """
    pages = stored(pages.select(F.col(f"`{page_id}`").alias("page_id"), F.regexp_replace(f"`{url}`", "[\r\n]", "").alias("url"),
                                F.coalesce(F.col(f"`{html}`"), F.lit("")).alias("html"))
                   .withColumn("digest", base32_sha1(F.col("html").cast("binary")))
                   .withColumn("row", F.monotonically_increasing_id()), "pages")
    order = F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "row")
    copies = (pages.filter(F.octet_length("html") >= least_bytes).groupBy("digest")
              .agg(F.count("*").alias("n"), F.min(order).alias("first")).filter("n > 1")
              .select("digest", F.col("first.row").alias("original")))
    pages = pages.join(copies, "digest", "left")
    again = F.coalesce(F.col("original") != F.col("row"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit("\r\n\r\n"))
    own = _record_id("response", F.col("row"))
    common = {"WARC-Date": F.lit(date), "WARC-Target-URI": F.col("url")}
    response = _record({
        "WARC-Type": F.when(again, "revisit").otherwise("response"), "WARC-Record-ID": own, **common,
        "WARC-Profile": F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "WARC-Refers-To": F.when(again, _record_id("response", F.col("original"))),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "Content-Type": F.lit("application/http; msgtype=response")}, F.when(again, http).otherwise(F.concat(http, "html")))
    request = _record({
        "WARC-Type": F.lit("request"), "WARC-Record-ID": _record_id("request", F.col("row")), **common,
        "WARC-Concurrent-To": own, "Content-Type": F.lit("application/http; msgtype=request")},
        F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1\r\n\r\n")))
    metadata = _record({
        "WARC-Type": F.lit("metadata"), "WARC-Record-ID": _record_id("metadata", F.col("row")), **common,
        "WARC-Concurrent-To": own, "Content-Type": F.lit("application/warc-fields")},
        F.coalesce(F.concat(F.lit("page_id: "), F.col("page_id").cast("string"), F.lit("\r\n")), F.lit("")))
    pages.select(F.explode(F.array(request, response, metadata))).write.text(path, compression="gzip", lineSep="\n")


def _fields(block: bytes) -> dict[str, str]:
    """Header lines by lower-case name; a later line of the same name wins."""
    lines = (x.partition(b":") for x in block.split(b"\r\n") if b":" in x)
    return {name.decode("utf-8", "replace").strip().lower(): value.decode("utf-8", "replace").strip() for name, _, value in lines}


def _parsed(record: bytes) -> dict | None:
    """A record from its version digit on; None while its content is not complete."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = _fields(head.partition(b"\r\n")[2])
    length = int(headers.get("content-length", 0))
    if len(rest) < length:
        return None
    content, fields = rest[:length], {}
    if headers.get("content-type", "").startswith("application/http"):
        http, _, content = content.partition(b"\r\n\r\n")
        fields = _fields(http.partition(b"\r\n")[2])
    elif headers.get("content-type", "").startswith("application/warc-fields"):
        fields = _fields(content)
    revisit = headers.get("warc-type") == "revisit"
    return {"record_id": headers.get("warc-record-id"), "type": headers.get("warc-type"), "uri": headers.get("warc-target-uri"),
            "concurrent_to": headers.get("warc-concurrent-to"), "refers_to": headers.get("warc-refers-to"),
            "fields": list(fields.items()), "payload": None if revisit else content,
            "payload_bytes": int(fields.get("content-length", 0)) if revisit else len(content),
            "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None if revisit else _digest(content)}


def _digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the gzipped WARC files under ``path``.

    ``payload`` is the content without HTTP headers, with its size and SHA-1 as
    found in the archive; ``fields`` are the HTTP headers or the fields of a
    metadata record.  A revisit has no payload, and its size and digest are
    those it states for the full payload.  A record cut off at the end of a
    file is left out.
    """
    kinds = {"payload": pa.binary(), "payload_bytes": pa.int64(), "fields": pa.map_(pa.string(), pa.string())}
    schema = pa.schema([(c.split()[0], kinds.get(c.split()[0], pa.string())) for c in RECORD.replace("string,string", "").split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, begun = None, b""
        for batch in batches:
            rows = []
            for name, piece in zip(batch.column("file").to_pylist(), batch.column("value").to_pylist()):
                if name != file:  # what precedes a file's first mark is no record
                    file, begun = name, b""
                    if piece[1:3] != b"\r\n":
                        continue
                begun = begun + _MARK.encode() + piece if begun else piece
                record = _parsed(begun) if begun[1:3] == b"\r\n" else {}
                if record is not None:
                    begun = b""
                    if record:
                        rows.append(record)
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    lines = spark.read.text(path, lineSep=_MARK).select(F.col("value").cast("binary"), F.input_file_name().alias("file"))
    return lines.mapInArrow(run, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id`` and the structs ``response``, ``request`` and ``metadata``.

    Requests and metadata are joined to the response or revisit that they name
    as concurrent.  A part that is missing is null; of several with the same
    role the one with the smallest record id is taken.  Other records, and
    those whose response is missing, give no row.
    """
    parts = [c for c in records.columns if c != "concurrent_to"]
    part = F.struct(*parts)
    role = {"response": ["response", "revisit"], "request": ["request"], "metadata": ["metadata"]}
    return (records.filter(F.col("type").isin(*sum(role.values(), [])))
            .groupBy(F.when(F.col("type").isin(*role["response"]), F.col("record_id")).otherwise(F.col("concurrent_to")).alias("capture_id"))
            .agg(*[F.min_by(F.when(F.col("type").isin(*types), part), F.when(F.col("type").isin(*types), F.col("record_id"))).alias(name)
                   for name, types in role.items()])
            .filter("response IS NOT NULL"))
