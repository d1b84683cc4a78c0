"""Writing page archives (WARC) and reading them back, damaged ones included.

Pages are written by Spark's text writer, one record after another; a record
ends with the two line ends that separate records, so the files are plain WARC
files. A payload that other pages share is stored once, as the ``response`` of
one of them, and the others become ``revisit`` records that refer to it.

The reader takes whole files, whose size the writer bounds, and checks every
record: version line, header, length, the separator after the payload and the
payload's digest. After a failed check it searches for the next place that
starts a valid record, or in a compressed file for the next valid member,
reads on from there, and reports the bytes between as a quarantined gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotune.llm.sizes import broadcast_if_small
from aerotune.session import ensure_checkpoint_dir

VERSION = b"WARC/1.0\r\n"
END = b"\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
SHARED_BYTES = 1000  # smaller payloads are cheaper to repeat than to refer to
FILE_BYTES = 16_000_000
RECORD_SCHEMA = ("file string, at long, length long, fault string, record_type string, record_id string, "
                 "uri string, refers_to string, payload_digest string, payload binary")
_NEXT = re.compile(rb"WARC/1\.[01]\r\n")
_HEADER_END = re.compile(rb"\r\n(?:\r\n|WARC/1\.[01]\r\n)")  # or the next record, if the end is missing
_MEMBER = b"\x1f\x8b\x08"


# ---------------------------------------------------------------------------
# Writing


def page_records(pages: DataFrame) -> DataFrame:
    """One record per row of ``pages(page_id, url, html)`` as text, with what it says about itself.

    Of the pages with equal payloads of at least 1000 bytes the one with the
    largest id is the response. Rows that repeat that id are responses too. A
    null html is an empty payload; line ends inside a url become spaces. Records are
    dated with the time of writing.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ").alias("url"),
                        payload.alias("html"), F.octet_length(payload).cast("long").alias("bytes"),
                        F.sha1(payload.cast("binary")).alias("digest"))
    shared = (rows.filter(F.col("bytes") >= SHARED_BYTES).groupBy("digest")
              .agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("n")).filter("n > 1")
              .select("digest", "kept").checkpoint())
    rows = rows.join(broadcast_if_small(shared), "digest", "left")
    revisit = F.col("kept").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("kept"))
    page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    written = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                            "yyyy-MM-dd'T'HH:mm:ss'Z'")
    sha = F.base64(F.unhex("digest"))
    head = F.concat(
        F.lit(VERSION.decode()),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), page, F.lit(">"))),
        line("WARC-Date", written),
        line("WARC-Target-URI", F.col("url")),
        F.when(revisit, F.concat(
            line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("kept").cast("string"), F.lit(">"))),
            line("WARC-Profile", F.lit(SAME_PAYLOAD)))).otherwise(F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1-base64:"), sha)),
        line("Content-Length", F.when(revisit, F.lit("0")).otherwise(F.col("bytes").cast("string"))),
        F.lit("\r\n"))
    return rows.select(F.concat(head, F.when(revisit, F.lit("")).otherwise(F.col("html"))).alias("record"))


def write_archive(pages: DataFrame, path: str) -> None:
    """Write ``pages`` as WARC files of bounded size under ``path``, a new folder."""
    records = page_records(pages)
    # Files follow the scan's partitions, cut by a number of records that keeps them small.
    typical = pages.agg(F.avg(F.octet_length("html"))).first()[0] or 0
    (records.write.option("lineSep", END.decode())
     .option("maxRecordsPerFile", max(1, int(FILE_BYTES / (typical + 400)))).text(path))


# ---------------------------------------------------------------------------
# Reading


def _header(data: bytes, at: int) -> tuple[dict[str, str], int] | None:
    """Header fields of the record that starts at ``at`` and where its payload starts."""
    if not _NEXT.match(data, at):
        return None
    found = _HEADER_END.search(data, at)
    if not found or found.group() != END:
        return None
    end = found.start()
    fields = {}
    for line in data[at:end].split(b"\r\n")[1:]:
        name, colon, value = line.partition(b":")
        if not colon:
            return None
        fields[name.decode("latin-1").strip().lower()] = value.decode("utf-8", "replace").strip()
    if "warc-type" not in fields or not fields.get("content-length", "").isdigit():
        return None
    return fields, end + len(END)


def _digest_matches(said: str, payload: bytes) -> bool:
    kind, _, value = said.partition(":")
    digest = hashlib.sha1(payload).digest()
    known = {"sha1-base64": base64.b64encode(digest).decode(), "sha1": base64.b32encode(digest).decode()}
    return kind not in known or known[kind] == value


def read_records(data: bytes) -> Iterator[dict]:
    """Records and gaps of one uncompressed file, in order; gaps have a ``fault``.

    A record counts when its header can be read, its payload is complete, the
    separator follows it, and its digest (if it has one of its own payload) is
    right.
    """
    at, gap, fault = 0, None, ""
    while at < len(data):
        found, wrong = _header(data, at), "no record starts here"
        if found:
            fields, start = found
            size = int(fields["content-length"])
            end = start + size
            if data[end:end + len(END)] != END:
                wrong = "the payload has another length"
            elif fields["warc-type"] != "revisit" and not _digest_matches(
                    fields.get("warc-payload-digest", ""), data[start:end]):
                wrong = "the payload has another digest"
            else:
                if gap is not None:
                    yield {"at": gap, "length": at - gap, "fault": fault}
                    gap = None
                yield {"at": at, "length": end + len(END) - at, "fields": fields, "payload": data[start:end]}
                at = end + len(END)
                continue
        if gap is None:
            gap, fault = at, wrong
        later = _NEXT.search(data, at + 1)
        at = later.start() if later else len(data)
    if gap is not None:
        yield {"at": gap, "length": len(data) - gap, "fault": fault}


def _member(data: bytes, at: int) -> tuple[bytes, int] | None:
    """What the gzip member at ``at`` holds and where it ends, if it is whole."""
    inflate, parts, end = zlib.decompressobj(31), [], at
    try:
        while not inflate.eof and end < len(data):
            parts.append(inflate.decompress(data[end:end + 65_536]))
            end = min(end + 65_536, len(data))
    except zlib.error:
        return None
    return (b"".join(parts), end - len(inflate.unused_data)) if inflate.eof else None


def read_members(data: bytes) -> Iterator[dict]:
    """Records and gaps of a file of gzip members; places are those in the compressed file."""
    at, gap = 0, None
    while at < len(data):
        if whole := _member(data, at):
            plain, end = whole
            if gap is not None:
                yield {"at": gap, "length": at - gap, "fault": "no member can be read here"}
                gap = None
            for record in read_records(plain):
                yield record | {"at": at, "length": end - at}
            at = end
            continue
        gap = at if gap is None else gap
        later = data.find(_MEMBER, at + 1)
        at = later if later >= 0 else len(data)
    if gap is not None:
        yield {"at": gap, "length": len(data) - gap, "fault": "no member can be read here"}


def read_archive(files: DataFrame) -> DataFrame:
    """Records and quarantined gaps of archive files given as ``(path, content)`` rows.

    A gap has a ``fault`` and its place in the file; a record has none. Records
    of other writers are returned too, with the fields they have. An empty file
    has neither.
    """
    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                file, data = batch.column(0)[i].as_py(), batch.column(1)[i].as_py() or b""
                rows, held = [], 0
                for r in (read_members if data[:2] == _MEMBER[:2] else read_records)(data):
                    fields = r.get("fields", {})
                    rows.append({"file": file, "at": r["at"], "length": r["length"], "fault": r.get("fault"),
                                 "record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"),
                                 "uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
                                 "payload_digest": fields.get("warc-payload-digest"), "payload": r.get("payload")})
                    held += r["length"]
                    if held > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=arrow)
    text = {"file", "fault", "record_type", "record_id", "uri", "refers_to", "payload_digest"}
    arrow = pa.schema([(c.split()[0], pa.string() if c.split()[0] in text else pa.binary()
                        if c.split()[0] == "payload" else pa.int64()) for c in RECORD_SCHEMA.split(", ")])
    return files.select("path", "content").mapInArrow(run, RECORD_SCHEMA)


def archive_files(pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` under ``path`` and return its files as ``(path, content)`` rows."""
    write_archive(pages, path)
    spark = pages.sparkSession
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)


def archived_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` as an archive under ``path``, read it back, and describe every page's record.

    A revisit has no payload of its own; its size and digest are those of the
    response it refers to, as its record states them.
    """
    records = read_archive(archive_files(pages, path)).filter("fault IS NULL")
    kind = pages.schema["page_id"].dataType

    def page(column: str) -> Column:
        return F.nullif(F.regexp_extract(column, "^<urn:page:(.*)>$", 1), F.lit("")).cast(kind)
    own = records.select(
        page("record_id").alias("page_id"), F.length("payload").cast("long").alias("own_bytes"),
        F.lower(F.hex(F.unbase64(F.substring_index("payload_digest", ":", -1)))).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to")).checkpoint()  # narrow, and read three times
    # Sizes of shared payloads come from the responses that were read.
    referred = own.filter("record_type = 'revisit'").select(F.col("refers_to").alias("_page")).distinct()
    sizes = own.filter("record_type = 'response'").join(referred, F.col("page_id") == F.col("_page")).groupBy(
        "_page").agg(F.max("own_bytes").alias("_bytes"))
    return own.join(sizes, F.col("refers_to") == F.col("_page"), "left").select(
        "page_id", F.coalesce("_bytes", "own_bytes").alias("payload_bytes"), "payload_digest", "record_type",
        "refers_to")
