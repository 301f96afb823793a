"""Read and write web pages as dictionary-compressed WARC archives (see ``warc_format``).

Individual records are too small to compress well. A Zstandard dictionary trained on a sample captures their common
content while keeping each record independently readable.
"""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    octet_length,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tidebook.llm import warc_format
from tidebook.llm.joins import lookup_join
from tidebook.llm.rows import map_rows
from tidebook.sources.files import Location, run_concurrently

SUFFIX = ".warc.zst"
# Sampled payloads are truncated to this length to bound the size of the dictionary training data.
_SAMPLED_BYTES = 16_384
# Bundles per archive. Spark rolls files over by row count, so records are bundled into rows of a known size.
_NUM_BUNDLES = 64

_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    dictionary_bytes: int = 112_640,
    sample_records: int = 2_000,
    level: int = 6,
    archive_bytes: int = 64 << 20,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to archives in a new ``output_dir``.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the row with the lowest ID becomes a response record and the rest become revisit records. Null IDs
    sort last, and rows tied for the lowest ID are all responses. A null URL is written as ``about:blank``; control
    characters, spaces and non-ASCII characters are percent-encoded. Other columns are ignored. Empty input produces a
    directory with no archives.

    The dictionary is trained on up to ``sample_records`` records sampled across the table, and omitted if there are
    too few to train on. Regardless of partition size, archives roll over at about ``archive_bytes``, which is how
    much a task must hold in memory to read one. Records are never split across archives.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.selectExpr(
        "CAST(page_id AS BIGINT)", "url", "CAST(nvl(html, '') AS BINARY) AS payload"
    )
    dictionary = spark.sparkContext.broadcast(
        _train_dictionary(pages, date, dictionary_bytes, sample_records, level)
    )

    def compress_records(rows: Iterator[dict]) -> Iterator[tuple]:
        compression_dict = (
            zstandard.ZstdCompressionDict(dictionary.value)
            if dictionary.value
            else None
        )
        compressor = zstandard.ZstdCompressor(
            level, compression_dict, write_checksum=True
        )
        dictionary_frame = (
            warc_format.build_dictionary_frame(dictionary.value)
            if dictionary.value
            else b""
        )
        frames = (
            compressor.compress(warc_format.build_page_record(**row, date=date))
            for row in rows
        )
        for index, bundle in enumerate(
            _bundle_frames(frames, archive_bytes // _NUM_BUNDLES)
        ):
            yield (bundle if index % _NUM_BUNDLES else dictionary_frame + bundle,)

    # Spark's text writer passes bytes through unchanged and commits only one attempt per task, on any file system.
    # It requires a line separator, so use an empty skippable frame, which readers ignore.
    bundles = map_rows(
        _with_originals(pages, min_revisit_bytes),
        compress_records,
        pa.schema({"frame": pa.binary()}),
    )
    writer = bundles.select(col("frame").cast("string")).write.option(
        "maxRecordsPerFile", _NUM_BUNDLES
    )
    writer.text(
        output_dir, compression="none", lineSep=warc_format.EMPTY_FRAME.decode("ascii")
    )
    output_location = Location(spark, output_dir)
    run_concurrently(
        Location.move_to,
        (
            (part, output_location / part.name.replace(".txt", SUFFIX))
            for part in output_location.children()
        ),
    )


def read_warc(spark: SparkSession, input_dir: str, payloads: bool = True) -> DataFrame:
    """Read the response and revisit records in ``input_dir``, with their archive, offset and length for random access.

    ``payload_bytes`` and ``payload_digest`` describe the full payload. ``payload`` itself is null for revisits, and
    for all records if ``payloads`` is false. A payload that does not match its digest raises an error. Each task
    holds one archive in memory at a time.
    """

    def parse_archives(files: Iterator[dict]) -> Iterator[tuple]:
        for file in files:
            for offset, length, record in warc_format.iter_archive_records(
                file["content"]
            ):
                headers, body = warc_format.split_message(record)
                if headers["warc-type"] in ("response", "revisit"):
                    block = body[: int(headers["content-length"])]
                    yield *_record_to_row(headers, block, payloads), file[
                        "path"
                    ], offset, length

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(input_dir)
    )
    return map_rows(files.select("path", "content"), parse_archives, _RECORD_SCHEMA)


def _bundle_frames(frames: Iterable[bytes], target_bytes: int) -> Iterator[bytes]:
    bundle = bytearray()
    for frame in frames:
        bundle += frame
        if len(bundle) >= target_bytes:
            yield bytes(bundle)
            bundle.clear()
    if bundle:
        yield bytes(bundle)


def _record_to_row(
    headers: dict[str, str], block: bytes, include_payload: bool
) -> tuple:
    http_headers, payload = warc_format.split_message(block)
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("page-id", "refers-to-page-id")
    )
    algorithm, _, expected_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    if headers["warc-type"] == "revisit":
        payload_fields = (
            None,
            (
                int(http_headers["content-length"])
                if "content-length" in http_headers
                else None
            ),
            expected_digest,
        )
    else:
        digest = warc_format.payload_digest(payload)
        if algorithm == "sha1" and digest != expected_digest:
            raise ValueError(
                f"The payload of {headers['warc-record-id']} does not match its digest."
            )
        payload_fields = payload if include_payload else None, len(payload), digest
    return (
        page_id,
        headers.get("warc-target-uri"),
        headers["warc-type"],
        refers_to,
        *payload_fields,
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an ``original`` column with the page each revisit refers to, shuffling digests instead of payloads."""
    digest = unhex(sha2("payload", 256))
    first_page = min_by(
        struct("page_id", "url"),
        when(col("page_id").isNotNull(), struct("page_id", "url")),
    )
    by_digest = pages.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        digest.alias("key")
    )
    duplicates = by_digest.agg(
        first_page.alias("value"), count("*").alias("rows")
    ).filter("rows > 1")
    # A lookup entry is assumed to take a few dozen bytes, so a long URL counts as several entries.
    entry_weight = 1 + coalesce(octet_length("value.url"), lit(0)) / 64
    joined = lookup_join(pages, digest, duplicates, "original", entry_weight)
    return joined.withColumn(
        "original", expr("IF(page_id <=> original.page_id, NULL, original)")
    )


def _train_dictionary(
    pages: DataFrame, date: str, dictionary_bytes: int, sample_records: int, level: int
) -> bytes:
    is_sampled = (
        pmod(xxhash64("page_id", "url"), lit(max(1, pages.count())))
        < 0.9 * sample_records
    )
    sample = (
        pages.filter(is_sampled)
        .withColumn("payload", substring("payload", 1, _SAMPLED_BYTES))
        .limit(sample_records)
    )
    training_records = sorted(
        warc_format.build_page_record(**row, date=date, original=None)
        for row in sample.toArrow().to_pylist()
    )
    try:
        # 1,024-byte segments and 8-byte d-mers work well for markup, and setting both skips the parameter search.
        return zstandard.train_dictionary(
            dictionary_bytes, training_records, k=1_024, d=8, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""
