"""Write web pages as WARC archives (ISO 28500) and read archives back, recovering from corruption.

Each record is written as a separate gzip member to isolate corruption. The reader validates every member and record.
On failure it resynchronizes at the next valid member or version line and reports the skipped bytes as a quarantined
gap. For an archive compressed as a single member, it recovers the records that precede the corruption.
Archives are streamed and decompressed incrementally, so task memory depends on the largest record, not the archive size.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    lit,
    md5,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    struct,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from barloom.llm.text_arrays import SLICE_BYTES, row_slices
from barloom.operators.series import join_skewed
from barloom.storage import ensure_checkpoint_dir

MIN_REVISIT_BYTES = 1_000
ARCHIVE_BYTES = 64 << 20

CRLF, BLANK_LINE = "\r\n", b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
VERSION_LINE = re.compile(rb"WARC/[01]\.[0-9]{1,2}\r\n")
MEMBER_OR_VERSION_LINE = re.compile(re.escape(GZIP_MAGIC) + b"|" + VERSION_LINE.pattern)
HEADER_LINE = re.compile(rb"([A-Za-z0-9_.-]+):([^\r\n]*+(?:\r\n[ \t][^\r\n]*+)*+)\r\n")
REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
INFLATE_STEP, SEARCH_STEP = 1 << 14, 1 << 16

# Larger headers count as malformed. Larger blocks are quarantined unread, since a corrupt length can have any value.
MAX_HEADER_BYTES = 1 << 20
MAX_BLOCK_BYTES = 1 << 30

# Bytes of a gzip member to buffer until its checksum is verified. They can be rescanned if verification fails.
HELD_BYTES = 16 << 20

# Glob pattern for each file extension. The last one matches the part files that Spark names and writes.
ARCHIVE_ENDINGS = {".warc": "*.warc", ".gz": "*.warc.gz", ".txt": "part-*.txt"}

# Each row is either a record or a gap with ``problem`` set. ``start`` and ``end`` are byte offsets in the archive.
ENTRIES = pa.schema(
    [
        ("archive", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("problem", pa.string()),
        ("headers", pa.map_(pa.string(), pa.string())),
        ("http_headers", pa.string()),
        ("payload", pa.binary()),
    ]
)


def build_page_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Serialize each row of ``page_id``, ``url`` and ``html`` to a binary WARC ``record``; other columns are ignored.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest page id becomes the response
    record and the others become revisit records with no payload. Null html is treated as empty, a null url becomes
    ``about:blank`` and null ids sort first. Duplicate rows produce duplicate records.
    """
    payload = col("payload")
    digest = col("digest")
    refers_to = col("refers_to")
    url = coalesce("url", lit("about:blank"))
    for unsafe_char in "\r\n\t ":
        url = replace(url, lit(unsafe_char), lit(f"%{ord(unsafe_char):02X}"))
    pages = pages.select(
        "page_id",
        url.alias("url"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    )
    pages = pages.withColumn("digest", sha1(payload))
    originals = (
        pages.where(F.length(payload) >= min_revisit_bytes)
        .select("digest", struct("page_id", "url").alias("page"))
        .groupBy("digest")
        .agg(F.max("page").alias("page"), count("*").alias("copies"))
        .where(col("copies") > 1)
        .select(
            "digest",
            col("page.page_id").alias("original_id"),
            col("page.url").alias("original_url"),
        )
    )

    def build_record_id(page_id: Column) -> Column:
        id_hash = md5(concat_ws(" ", page_id, digest, date))
        return regexp_replace(
            id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    date = lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    is_revisit = refers_to.isNotNull()
    http_template = CRLF.join(
        [
            "HTTP/1.1 200 OK",
            "Content-Type: text/html; charset=utf-8",
            "Content-Length: %s",
            "",
            "",
        ]
    )
    block = concat(
        format_string(http_template, F.length(payload)).cast("binary"),
        when(is_revisit, b"").otherwise(payload),
    )
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id(col("page_id")),
        "WARC-Date": date,
        "WARC-Target-URI": col("url"),
        "WARC-Profile": when(
            is_revisit,
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ),
        "WARC-Refers-To": when(is_revisit, build_record_id(refers_to)),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original_url")),
        "WARC-Payload-Digest": concat(lit("sha1:"), digest),
        "WARC-Block-Digest": concat(lit("sha1:"), sha1("block")),
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": refers_to,
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": F.length("block"),
    }
    header_lines = (
        concat(lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    )
    header_bytes = concat_ws(CRLF, lit("WARC/1.1"), *header_lines).cast("binary")
    return (
        join_skewed(pages, originals, ["digest"], "left", salt_by="page_id")
        .withColumn(
            "refers_to",
            when(~col("original_id").eqNullSafe(col("page_id")), col("original_id")),
        )
        .withColumn("block", block)
        .select(
            concat(header_bytes, lit(BLANK_LINE), "block", lit(BLANK_LINE)).alias(
                "record"
            )
        )
    )


def write_archives(
    records: DataFrame, folder: str, max_archive_bytes: int = ARCHIVE_BYTES
) -> None:
    """Write records to a new folder as gzipped archives of up to roughly ``max_archive_bytes`` each, uncompressed.

    Spark's text writer is used, so any file system works and all files are published in one commit. They keep Spark's
    ``part-*.txt`` names, since a rename is a full copy on an object store. The writer appends a separator to each
    row. A gzip member under 16 MB ends in a zero byte, so that byte is stripped and used as the separator.
    """

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in row_slices(
                batch["record"], min(max_archive_bytes, SLICE_BYTES)
            ):
                members = b"".join(
                    gzip.compress(record, 6, mtime=0)
                    for record in batch["record"][row_slice].to_pylist()
                )
                if not members.endswith(b"\0"):
                    members += gzip.compress(b"", mtime=0)
                yield pa.record_batch({"members": [members[:-1]]})

    members = records.mapInArrow(compress_batches, "members binary").select(
        col("members").cast("string")
    )
    members.write.options(
        maxRecordsPerFile=max(max_archive_bytes // SLICE_BYTES, 1)
    ).text(folder, "none", lineSep="\0")


class ByteStream:
    """A buffered stream of byte chunks, addressed by absolute offset. The ``held`` buffer starts at offset ``base``."""

    def __init__(self, chunks: Iterable[bytes]):
        self.chunks = iter(chunks)
        self.base = 0
        self.held = bytearray()

    def reaches(self, end: int) -> bool:
        """Buffer chunks up to offset ``end`` and return whether the stream is at least that long."""
        while (
            self.base + len(self.held) < end
            and (chunk := next(self.chunks, None)) is not None
        ):
            self.held += chunk
        return self.base + len(self.held) >= end

    def read(self, start: int, size: int) -> bytes:
        """Read ``size`` bytes from offset ``start``, or fewer at the end of the stream."""
        self.reaches(start + size)
        return bytes(
            memoryview(self.held)[start - self.base : start + size - self.base]
        )

    def forget_before(self, offset: int) -> None:
        """Discard the buffered bytes before ``offset``."""
        if offset > self.base:
            del self.held[: offset - self.base]
            self.base = offset

    def skip_to(self, pattern: re.Pattern, start: int) -> int:
        """Return the offset of a short pattern's next match, or of the stream's end. Skipped bytes are discarded."""
        while True:
            self.forget_before(start)
            has_more = self.reaches(self.base + 2 * SEARCH_STEP)
            if match := pattern.search(self.held, 0, 2 * SEARCH_STEP):
                return self.base + match.start()
            if not has_more:
                return self.base + len(self.held)
            start = self.base + SEARCH_STEP


class GzipMember:
    """Incrementally decompresses the gzip member at an offset. ``end`` is the read position, ``problem`` any error."""

    def __init__(self, stream: ByteStream, start: int):
        self.stream = stream
        self.end = start
        self.problem = None

    def __iter__(self) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(wbits=31)
        while not decompressor.eof:
            self.stream.forget_before(self.end - HELD_BYTES)
            compressed = self.stream.read(self.end, INFLATE_STEP)
            try:
                content = decompressor.decompress(compressed)
            except zlib.error:
                self.problem = "corrupt member"
                return
            if not compressed:
                self.problem = "member is cut off"
                return
            self.end += len(compressed) - len(decompressor.unused_data)
            yield content

    def entries(self) -> Iterator[dict]:
        """Yield the member's records and gaps. If it is corrupt, yield only records verifiable without its checksum.

        A record is verified if its block matches its digest and another record follows it. If the member is too large
        to buffer, records before the last ``HELD_BYTES`` are emitted after record-level validation only.
        """
        content, pending = ByteStream(self), deque()
        for entry in _scan_records(content, in_member=True):
            algorithm = (
                entry.get("headers", {})
                .get("warc-block-digest", "")
                .lower()
                .partition(":")[0]
            )
            pending.append(
                (
                    entry,
                    algorithm in DIGEST_ALGORITHMS
                    and VERSION_LINE.match(content.read(entry["end"], 16)),
                )
            )
            if "problem" in entry:
                entry[
                    "problem"
                ] += f" at bytes {entry['start']} to {entry['end']} of the member"
            while entry["end"] - pending[0][0]["end"] > HELD_BYTES:
                yield pending.popleft()[0]
        yield from (
            entry for entry, is_verified in pending if is_verified or not self.problem
        )


def parse_record(stream: ByteStream, start: int) -> dict:
    """Parse the record at ``start``, lowercasing header names. Raises ``ValueError`` at the first failed check."""
    stream.forget_before(start)
    stream.reaches(start + MAX_HEADER_BYTES)
    match = VERSION_LINE.match(stream.held)
    headers = {}
    if not match:
        raise ValueError("no version line")
    header_size = match.end()
    while match := HEADER_LINE.match(stream.held, header_size, MAX_HEADER_BYTES):
        name, header_size = match[1].decode().lower(), match.end()
        if name in headers and name in REQUIRED_HEADERS:
            raise ValueError("repeated header")
        headers[name] = b" ".join(match[2].split()).decode(errors="replace")
    if stream.read(start + header_size, 2) != b"\r\n" or any(
        name not in headers for name in REQUIRED_HEADERS
    ):
        raise ValueError("malformed header")
    if not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
        raise ValueError("malformed length")

    block_start = start + header_size + 2
    length = int(headers["content-length"])
    if length > MAX_BLOCK_BYTES:
        raise ValueError("block is too large for a row")
    if stream.read(block_start + length, len(BLANK_LINE)) != BLANK_LINE:
        raise ValueError("block does not end at its length")
    block = stream.read(block_start, length)
    algorithm, _, declared_digest = (
        headers.get("warc-block-digest", "").lower().partition(":")
    )
    if algorithm in DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, block).digest()
        if declared_digest.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise ValueError("block digest differs")

    record = {
        "start": start,
        "end": block_start + length + len(BLANK_LINE),
        "headers": headers,
        "payload": block,
    }
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, _, record["payload"] = block.partition(BLANK_LINE)
        record["http_headers"] = http_headers.decode("latin-1")
    return record


def recover_records(data: bytes | Iterable[bytes]) -> Iterator[dict]:
    """Yield an archive's valid records and the gaps between them, in order. ``data`` may be bytes or byte chunks.

    A gap reports its first failed check. Entries inside a gzip member take the member's start offset and current read
    position; gaps there include their uncompressed offsets in ``problem``. A corrupt member is quarantined in full,
    and any records recovered from it are yielded just before that gap.
    """
    return _scan_records(
        ByteStream([data] if isinstance(data, bytes) else data), in_member=False
    )


def _scan_records(stream: ByteStream, in_member: bool) -> Iterator[dict]:
    offset, gap, recovered_ids = 0, None, set()
    while prefix := stream.read(offset, len(GZIP_MAGIC)):
        stream.forget_before(offset)
        member = (
            GzipMember(stream, offset)
            if prefix == GZIP_MAGIC and not in_member
            else None
        )
        problem = None
        try:
            entries = member.entries() if member else [parse_record(stream, offset)]
            # A member may store its content uncompressed, in which case resynchronization finds its records again.
            if not member and entries[0]["headers"]["warc-record-id"] in recovered_ids:
                raise ValueError("record was already recovered")
        except ValueError as error:
            entries, problem = [], str(error)

        for entry in entries:
            if member and member.problem:
                recovered_ids.add(entry.get("headers", {}).get("warc-record-id"))
            elif gap:
                yield gap | {"end": offset}
                gap = None
            yield entry | {"start": offset, "end": member.end} if member else entry

        if problem := member.problem if member else problem:
            gap = gap or {"start": offset, "problem": problem}
            offset = stream.skip_to(
                VERSION_LINE if in_member else MEMBER_OR_VERSION_LINE, offset + 1
            )
        else:
            offset = member.end if member else entry["end"]
    if gap:
        yield gap | {"end": offset}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``.warc``, ``.warc.gz`` and ``write_archives`` files into records and gaps (schema ``ENTRIES``).

    Corruption never fails the job, and an empty file or folder produces no rows. Each archive is streamed through a
    single task, regardless of size. Spark's text reader supports any file system, and Hadoop's passthrough codec
    prevents it from decompressing or splitting the file.
    """

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
        remaining_bytes = {}
        for batch in batches:
            path_runs = pc.run_end_encode(batch["file_path"])
            for path, (start, stop) in zip(
                path_runs.values.to_pylist(),
                pairwise([0, *path_runs.run_ends.to_pylist()]),
            ):
                # The file may lack a trailing newline, which can only be detected from its size.
                size = remaining_bytes.get(path, batch["file_size"][start].as_py())
                chunk = b"\n".join(
                    [*batch["line"][start:stop].to_numpy(zero_copy_only=False), b""]
                )[:size]
                remaining_bytes = {path: size - len(chunk)}
                yield path, chunk

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, file_chunks in groupby(iter_chunks(batches), itemgetter(0)):
            entries, size = [], 0
            for entry in recover_records(map(itemgetter(1), file_chunks)):
                entries.append(entry | {"archive": path})
                size += len(entry.get("payload", b""))
                if size >= SLICE_BYTES or len(entries) >= 2_000:
                    yield pa.RecordBatch.from_pylist(entries, ENTRIES)
                    entries, size = [], 0
            yield pa.RecordBatch.from_pylist(entries, ENTRIES)

    codec = getattr(spark._jvm, "org.apache.hadoop.io.compress.PassthroughCodec")
    scans = []
    for extension, glob_pattern in ARCHIVE_ENDINGS.items():
        reader = spark.read.options(
            **{"io.compression.codecs": codec.CLASSNAME, codec.OPT_EXTENSION: extension}
        )
        lines = reader.text(folder, lineSep="\n", pathGlobFilter=glob_pattern)
        lines = lines.select(
            "_metadata.file_path",
            "_metadata.file_size",
            col("value").cast("binary").alias("line"),
        )
        scans.append(lines.mapInArrow(parse_archives, from_arrow_schema(ENTRIES)))
    return reduce(DataFrame.union, scans)


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to ``archives``, read them back into ``index`` and ``quarantine``, and return record metadata.

    A response's size and digest are computed from its payload. A revisit has no payload, so its headers supply them.
    """
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/warc-{uuid4().hex}"
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    write_archives(build_page_records(pages, datetime.now(UTC)), f"{out_dir}/archives")

    headers = col("headers")
    is_revisit = headers["warc-type"] == "revisit"
    declared_bytes = regexp_extract(
        "http_headers", r"Content-Length: (\d+)", 1
    ).try_cast("bigint")
    declared_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    metadata_cols = {
        "page_id": headers["page-id"].try_cast("bigint"),
        "payload_bytes": when(is_revisit, declared_bytes).otherwise(
            F.length("payload")
        ),
        "payload_digest": when(is_revisit, declared_digest).otherwise(sha1("payload")),
        "record_type": headers["warc-type"],
        "refers_to": headers["refers-to-page-id"].try_cast("bigint"),
    }
    location_cols = ["archive", "start", "end", "problem"]
    entries = read_archives(spark, f"{out_dir}/archives").withColumns(metadata_cols)
    entries.select(*location_cols, *metadata_cols).write.parquet(f"{out_dir}/index")

    index = spark.read.parquet(f"{out_dir}/index")
    index.where(col("problem").isNotNull()).select(*location_cols).write.parquet(
        f"{out_dir}/quarantine"
    )
    return index.where(col("problem").isNull()).select(*metadata_cols)


# DuckDB reference query for the expected output of ``archive_pages``.
ARCHIVED_PAGES_SQL = """
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           CASE WHEN strlen(payload) >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id)
           END AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
"""
