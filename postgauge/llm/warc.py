"""Web archives (WARC 1.1): writing pages as records, and a data source that reads them back.

``write_archives`` lays records down with Spark's text writer, so archives land on any storage Spark
can write to and a lost executor's files are written again. The ``warc`` source plans partitions over
whole files, reads a record's headers first and passes over the payload of records that the pushed
filters exclude.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, StringStartsWith

from postgauge.llm.frames import broadcast_small
from postgauge.session import cut_lineage, run_folder
from postgauge.tables import read_table

#: Columns of the source that come from a record's headers, by header name.
HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes long, payload binary"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(name: str, value: Column) -> Column:
    """A header line; line breaks inside a value become blanks, and a null value has no line."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit("\r\n")), F.lit(""))


def _urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", least_revisit: int = 100) -> None:
    """Write each row of ``pages`` (``page_id, url, html``) as a record of gzipped archives in ``folder``.

    The payload is the html in UTF-8, empty for null. Of equal payloads of at least
    ``least_revisit`` bytes, the smallest ``page_id`` is stored as a response and the others as
    revisits of it, without payload. Every record carries the digest and length of its full payload.
    Null urls leave out their header; other columns are ignored.
    """
    html = F.coalesce("html", F.lit(""))
    records = pages.select("page_id", "url", html.alias("html"), F.sha2(html.cast("binary"), 256).alias("digest"), F.octet_length(html).alias("n"))
    repeated = records.where(F.col("n") >= least_revisit).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
    repeated = cut_lineage(repeated.where("copies > 1").select(F.col("digest").alias("known"), "first"))
    records = records.join(broadcast_small(repeated), F.col("digest") == F.col("known"), "left")
    is_revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), _header("Content-Length", F.col("n")), F.lit("\r\n"))
    block = F.when(is_revisit, http).otherwise(F.concat(http, F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", _urn(F.col("page_id"))),
        _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(is_revisit, F.concat(_header("WARC-Refers-To", _urn(F.col("first"))), _header("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _header("Content-Length", F.octet_length("block")),
        F.lit("\r\n"),
        F.col("block"),
    )
    # Two line breaks end a record; the text writer puts them after every row.
    records.withColumn("block", block).select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)


class ArchiveFiles(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``: a row per record of the archives in a folder.

    Files may be plain or gzipped; hidden files are left out. Option ``payload`` set to ``false``
    passes over all payloads; ``partitionBytes`` is how much of the files one task reads at least.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options)


class WarcReader(DataSourceReader):
    def __init__(self, options):
        self.folder = options["path"]
        self.with_payload = options.get("payload", "true").lower() != "false"
        self.partition_bytes = int(options.get("partitionBytes", 32 << 20))
        self.tests: list[tuple[str, type, object]] = []

    def pushFilters(self, filters: list[Filter]):
        """Takes equality, membership and prefixes on header columns; the rest stays with Spark."""
        for f in filters:
            if isinstance(f, (EqualTo, In, StringStartsWith)) and f.attribute[0] in HEADERS:
                self.tests.append((HEADERS[f.attribute[0]], type(f), f.value))
            else:
                yield f

    def wanted(self, headers: dict[str, str]) -> bool:
        for name, kind, value in self.tests:
            own = headers.get(name)
            if own is None or not (own == value if kind is EqualTo else own in value if kind is In else own.startswith(value)):
                return False
        return True

    def partitions(self):
        files, folder = pyarrow.fs.FileSystem.from_uri(self.folder)
        found = files.get_file_info(pyarrow.fs.FileSelector(folder, recursive=True))
        found = sorted((f for f in found if f.is_file and f.base_name[0] not in "._"), key=lambda f: f.path)
        groups, size = [[]], 0
        for f in found:
            if groups[-1] and size + f.size > self.partition_bytes:
                groups.append([])
                size = 0
            groups[-1].append(f.path)
            size += f.size
        return [ArchiveFiles(g) for g in groups]

    def read(self, partition: ArchiveFiles) -> Iterator[pa.RecordBatch]:
        files, _ = pyarrow.fs.FileSystem.from_uri(self.folder)
        types = [pa.string()] * len(HEADERS) + [pa.int64(), pa.binary()]
        names = [*HEADERS, "payload_bytes", "payload"]
        rows: list[tuple] = []
        held = 0
        for path in partition.paths:
            with files.open_input_stream(path, compression=None, buffer_size=1 << 20) as raw:
                for row in read_records(gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw, self.wanted, self.with_payload):
                    rows.append(row)
                    held += len(row[-1] or b"")
                    if held > 8 << 20 or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _headers(stream) -> dict[str, str]:
    """Header lines up to the empty one, by lower-case name."""
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def read_records(stream, wanted, with_payload: bool) -> Iterator[tuple]:
    """Records of one archive: header columns, payload length and payload.

    Headers are parsed first; the block of an unwanted record is passed over undecoded. A payload is
    what follows the HTTP headers of a response, and null for revisits. Raises on a damaged record.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a record: {line[:40]!r}")
        headers = _headers(stream)
        length = int(headers["content-length"])
        if not wanted(headers):
            _pass_over(stream, length)
            continue
        size, payload = length, None
        if headers.get("content-type", "").startswith("application/http"):
            status = stream.readline()
            before = _Counted(stream)
            http = _headers(before)
            length -= len(status) + before.read_bytes
            size = int(http.get("content-length", length))
        if with_payload and headers["warc-type"] != "revisit":
            payload = stream.read(length)
            if len(payload) < length:
                raise ValueError(f"record {headers.get('warc-record-id')} is cut off")
        else:
            _pass_over(stream, length)
        yield (*(headers.get(h) for h in HEADERS.values()), size, payload)


class _Counted:
    """Lines of a stream, with the number of bytes they took."""

    def __init__(self, stream):
        self.stream, self.read_bytes = stream, 0

    def readline(self) -> bytes:
        line = self.stream.readline()
        self.read_bytes += len(line)
        return line


def _pass_over(stream, length: int) -> None:
    while length > 0:
        got = len(stream.read(min(length, 1 << 20)))
        if not got:
            raise ValueError("the last record is cut off")
        length -= got


def read_archives(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """The records of all archives in ``folder``, as :class:`WarcSource` gives them."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payload", str(payload).lower()).load(folder)


def _page_of(urn: Column) -> Column:
    return F.regexp_extract(urn, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and read the archives back: each page's payload length and digest, and
    which page a repeated payload refers to. Digests of stored payloads are computed from what was read."""
    folder = run_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder).select(
        _page_of(F.col("record_id")).alias("page_id"),
        F.coalesce(F.octet_length("payload"), F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        _page_of(F.col("refers_to")).alias("refers_to"),
    )
