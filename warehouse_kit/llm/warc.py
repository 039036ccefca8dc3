"""Web archives: write captures as WARC records, read records back, assemble them.

A capture is a request, the response to it (or a note that the response repeats an
earlier one) and metadata. They are records of their own, tied together by the
identifier of the response that the others name as concurrent.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_kit.llm.storage import stored

#: Ends a record's header, an HTTP header, and a record.
BREAK = "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = (
    "record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, "
    "payload_digest string, payload_bytes bigint, fields map<string,string>, payload binary"
)


def _identifier(*parts: Column) -> Column:
    """A fixed identifier in the form of a UUID."""
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(F.md5(F.concat_ws("|", *parts)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _record(kind: str | Column, identifier: Column, headers: dict[str, Column], block: Column) -> Column:
    """One record without its closing line breaks; headers that are NULL are left out."""
    named = {
        "WARC-Type": F.lit(kind) if isinstance(kind, str) else kind,
        "WARC-Record-ID": identifier,
        **headers,
        "Content-Length": F.octet_length(block).cast("string"),
    }
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{n}: "), v) for n, v in named.items()]), F.lit(BREAK), block)


def write_captures(df: DataFrame, key: str, url: str, html: str, folder: str, date: str, smallest: int = 1000) -> None:
    """Write every page as request, response and metadata records into gzip archives.

    Of pages with equal payloads of at least ``smallest`` bytes, the one with the largest
    key is written out and the others revisit it. NULL pages are empty; a NULL address
    is left out. ``date`` is the capture time for the headers. Pages that agree in key
    and payload are one capture. A page without a key revisits any equal one that has one. Other columns are not read.
    """
    pages = df.select(F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    digest = F.sha1(F.col("html").cast("binary"))
    large = stored(pages.where(F.octet_length("html") >= smallest).select("key", digest.alias("digest")))
    kept = large.groupBy("digest").agg(F.max("key").alias("_kept"), F.count(F.lit(1)).alias("n")).where("n > 1 AND _kept IS NOT NULL")
    again = large.join(kept, "digest").where("key IS NULL OR key < _kept").select(F.col("key").alias("_key"), F.col("digest").alias("_digest"), "_kept").distinct()
    told = pages.withColumn("digest", digest).join(again, F.col("key").eqNullSafe(F.col("_key")) & (F.col("digest") == F.col("_digest")), "left")

    identify = lambda kind, who: _identifier(F.lit(kind), who.cast("string"), F.col("digest")) 
    response, revisit = identify("response", F.col("key")), F.col("_kept").isNotNull()
    address = F.regexp_replace("url", "[\\x00-\\x20\\x7f]", "%20")
    common = {"WARC-Date": F.lit(date), "WARC-Target-URI": address}
    answer = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html").cast("string"), F.lit(BREAK)
    )
    records = F.array(
        _record("request", identify("request", F.col("key")), common | {"WARC-Concurrent-To": response, "Content-Type": F.lit("application/http;msgtype=request")}, F.concat(F.lit("GET "), F.coalesce(address, F.lit("/")), F.lit(" HTTP/1.1" + BREAK))),
        _record(
            F.when(revisit, "revisit").otherwise("response"),
            response,
            common
            | {
                "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
                "WARC-Refers-To": F.when(revisit, identify("response", F.col("_kept"))),
                "WARC-Profile": F.when(revisit, SAME_PAYLOAD),
                "Content-Type": F.lit("application/http;msgtype=response"),
            },
            F.when(revisit, answer).otherwise(F.concat(answer, "html")),
        ),
        _record("metadata", identify("metadata", F.col("key")), common | {"WARC-Concurrent-To": response, "Content-Type": F.lit("application/warc-fields")}, F.concat(F.lit("capture: "), F.coalesce(F.col("key").cast("string"), F.lit("")))),
    )
    told.select(F.explode(records).alias("value")).write.option("lineSep", BREAK).option("compression", "gzip").text(folder)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the byte stream of each archive into records by the lengths that they state."""
    stop, schema = BREAK.encode(), None
    schema = pa.schema(
        [(n, pa.string()) for n in ("record_id", "record_type", "concurrent_to", "refers_to", "target_uri", "payload_digest")]
        + [("payload_bytes", pa.int64()), ("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())]
    )
    archive, head, need, parts, held = None, None, 0, [], 0
    for batch in batches:
        rows: list[tuple] = []
        for path, piece in zip(batch.column("path").to_pylist(), batch.column("piece").to_pylist()):
            if path != archive:
                archive, head, parts, held = path, None, [], 0
            parts.append(piece + stop)
            held += len(piece) + len(stop)
            while True:
                if head is None:
                    data = b"".join(parts).lstrip(b"\r\n")
                    at = data.find(stop)
                    parts, held = [data], len(data)
                    if at < 0:
                        break
                    head, parts, held = _fields(data[:at]), [data[at + 4 :]], len(data) - at - 4
                    need = int(head.get("content-length", 0))
                if held < need:
                    break
                data = b"".join(parts)
                rows.append(_row(head, data[:need]))
                head, parts, held = None, [data[need:]], len(data) - need
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows else [pa.array([], f.type) for f in schema], schema=schema)


def _row(head: dict[str, str], block: bytes) -> tuple:
    kind, fields, payload = head.get("warc-type"), {}, block
    if head.get("content-type", "").startswith("application/http"):
        start, _, payload = block.partition(BREAK.encode())
        fields = _fields(start)
    elif head.get("content-type") == "application/warc-fields":
        fields = _fields(block)
    digest, size = hashlib.sha1(payload).hexdigest(), len(payload)
    if kind == "revisit":
        digest, size = head.get("warc-payload-digest", "").removeprefix("sha1:"), int(fields.get("content-length", 0))
    names = ("warc-record-id", "warc-type", "warc-concurrent-to", "warc-refers-to", "warc-target-uri")
    return (*(head.get(n) for n in names), digest, size, list(fields.items()), payload)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all gzip archives below ``folder``, each archive read as one stream.

    ``fields`` are the names and values of an HTTP header or of a metadata block, with names in
    lower case. ``payload_digest`` (hex SHA-1) and ``payload_bytes`` are taken from what
    is read; for a revisit, whose payload is elsewhere, they are the ones it states.
    """
    pieces = spark.read.option("lineSep", BREAK).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.gz").text(folder)
    return pieces.select(F.col("_metadata.file_path").alias("path"), F.col("value").cast("binary").alias("piece")).mapInArrow(_parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id`` and the structs ``response``, ``request`` and ``metadata``.

    Each struct holds the record's columns, of which callers may drop what they don't need
    before. Requests and metadata join the response that they name as concurrent; without
    one, the response's place is NULL.
    """
    of = lambda *kinds: F.any_value(F.when(F.col("record_type").isin(*kinds), F.struct("*")), F.lit(True)) 
    keyed = records.withColumn("capture_id", F.coalesce("concurrent_to", "record_id"))
    parts = {"response": ("response", "revisit"), "request": ("request",), "metadata": ("metadata",)}
    return keyed.groupBy("capture_id").agg(*[of(*kinds).alias(name) for name, kinds in parts.items()])
