import base64
import hashlib
import struct
from pathlib import Path
from urllib.parse import urlparse

import pytest
import zstandard
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from tests.llm.texts import collect_by_id, random_words
from tidebook.llm.queries import archived_pages, read_table
from tidebook.llm.warc import read_warc, write_warc
from tidebook.llm.warc_format import iter_archive_records, split_message

SCHEMA = "page_id long, url string, html string"


def payload_size_and_digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_recorded_pages_round_trip(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    pages = collect_by_id(read_table(spark, data_dir, "pages"), "html", "page_id")
    first_ids = {html: page_id for page_id, html in sorted(pages.items(), reverse=True)}
    assert sorted(archived_pages(spark, data_dir).collect()) == sorted(
        (
            n,
            *payload_size_and_digest(html),
            *(
                ("response", None)
                if first_ids[html] == n
                else ("revisit", first_ids[html])
            ),
        )
        for n, html in pages.items()
    )


def test_record_is_readable_by_offset_with_embedded_dictionary(
    spark, data_root, tmp_path
):
    pages_df = read_table(spark, str(data_root / "sf0.01"), "pages").repartition(3)
    write_warc(pages_df, str(tmp_path / "crawl"))
    records = read_warc(spark, str(tmp_path / "crawl")).collect()
    html_by_id = collect_by_id(pages_df, "html", "page_id")
    assert {record.page_id: record.payload.decode() for record in records} == html_by_id
    assert len(list((tmp_path / "crawl").glob("*.warc.zst"))) == 3

    size_without_dictionary = 0
    for record in records:
        archive = Path(urlparse(record.archive).path).read_bytes()
        magic, length = struct.unpack_from("<II", archive)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + length])
        )
        frame = archive[record.offset : record.offset + record.length]
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        content = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        assert content.startswith(b"WARC/1.1\r\n") and content.endswith(
            record.payload + b"\r\n\r\n"
        )
        size_without_dictionary += len(zstandard.compress(content, 6))
    assert sum(record.length for record in records) < 0.75 * size_without_dictionary


def test_large_partition_splits_into_archives_each_starting_with_dictionary(
    spark, tmp_path
):
    html_by_id = {n: " ".join(random_words(n, 100)) for n in range(3_000)}
    pages_df = spark.createDataFrame(
        [(n, f"http://a.example/{n}", text) for n, text in html_by_id.items()], SCHEMA
    )
    write_warc(
        pages_df.coalesce(1),
        str(tmp_path / "crawl"),
        dictionary_bytes=8_192,
        archive_bytes=200_000,
    )
    archives = [path.read_bytes() for path in (tmp_path / "crawl").glob("*.warc.zst")]
    assert len(archives) > 3 and max(map(len, archives)) < 250_000
    assert {struct.unpack_from("<I", archive) for archive in archives} == {
        (0x184D2A5D,)
    }
    records = read_warc(spark, str(tmp_path / "crawl")).collect()
    assert sorted(
        (record.page_id, record.payload.decode()) for record in records
    ) == sorted(html_by_id.items())


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_edge_case_pages_and_revisit_records(spark, tmp_path, min_revisit_bytes):
    # The forged payload mimics a WARC record boundary.
    forged = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    long_html = "😀" * 1_500_000
    rows = [
        (5, "http://a.example/é x\r\nPage-ID: 0", forged),
        (-2, None, forged),
        (None, "", forged),
        (9, "http://b/", long_html),
    ]
    rows += [
        (3, "http://c/", None),
        (4, "http://d/", ""),
        (7, "http://e/", "same"),
        (7, "http://e/", "same"),
    ]
    pages_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: lit("clash") for name in ("payload", "original")}
    )
    write_warc(pages_df, str(tmp_path / "crawl"), min_revisit_bytes)
    records_df = (
        read_warc(spark, str(tmp_path / "crawl"))
        .orderBy("page_id")
        .drop("payload", "archive", "offset", "length")
    )
    assert records_df.collect() == [
        (None, "about:blank", "revisit", -2, *payload_size_and_digest(forged)),
        (-2, "about:blank", "response", None, *payload_size_and_digest(forged)),
        (3, "http://c/", "response", None, *payload_size_and_digest("")),
        (
            4,
            "http://d/",
            *(("response", None) if min_revisit_bytes else ("revisit", 3)),
            *payload_size_and_digest(""),
        ),
        (
            5,
            "http://a.example/%C3%A9%20x%0D%0APage-ID:%200",
            "revisit",
            -2,
            *payload_size_and_digest(forged),
        ),
        *[(7, "http://e/", "response", None, *payload_size_and_digest("same"))] * 2,
        (9, "http://b/", "response", None, *payload_size_and_digest(long_html)),
    ]
    archives = (path.read_bytes() for path in (tmp_path / "crawl").glob("*.warc.zst"))
    headers = [
        split_message(record)[0]
        for archive in archives
        for _, _, record in iter_archive_records(archive)
    ]
    response_ids = {
        header["warc-record-id"]
        for header in headers
        if header["warc-type"] == "response"
    }
    assert {
        header["warc-refers-to"]
        for header in headers
        if header["warc-type"] == "revisit"
    } < response_ids


def test_empty_input_writes_no_records_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    write_warc(spark.createDataFrame([], SCHEMA), str(tmp_path / "crawl"))
    assert read_warc(spark, str(tmp_path / "crawl")).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_warc(spark.createDataFrame([], SCHEMA), str(tmp_path / "crawl"))


def test_truncated_archive_is_rejected():
    with pytest.raises(ValueError, match="cut off"):
        list(
            iter_archive_records(
                zstandard.compress(b"a record that is deliberately damaged")[:-3]
            )
        )
