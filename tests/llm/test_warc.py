"""Tests for WARC archives: SQL parity, page round trips, and compatibility with an independent Zstandard reader."""

import io
import struct
from datetime import datetime, timezone
from pathlib import Path
from random import Random

import pytest
import zstandard

from foilwake.llm import queries, warc_format
from foilwake.llm.warc import ArchiveConfig, read_warc, restore_pages, write_warc
from tests.builders import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    assert_matches_sql,
    sort_rows,
    generate_text,
    read_rows,
    make_corpus_df,
)

CAPTURE_TIME = datetime(2026, 5, 16, 12, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    """Write 300 pages sharing one HTML template, plus a duplicate of the first, to small archives."""
    rng = Random(1)
    archive_dir = tmp_path_factory.mktemp("warc") / "archives"
    html_template = f"<html><nav>{generate_text(rng, 150)}</nav><p>%s</p></html>"
    pages = [
        (
            page_id,
            f"http://example.org/{page_id}",
            html_template % generate_text(rng, 30),
        )
        for page_id in range(300)
    ]
    pages.append((300, "http://example.org/copy", pages[0][2]))
    write_warc(
        make_corpus_df(spark, "pages", pages),
        str(archive_dir),
        CAPTURE_TIME,
        ArchiveConfig(10_000, dictionary_bytes=4_000),
    )
    return archive_dir


def split_archive(path):
    data = Path(path).read_bytes()
    magic, dictionary_size = struct.unpack_from("<II", data)
    assert magic == 0x184D2A5D
    return (
        zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(data[8 : 8 + dictionary_size])
        ),
        data,
    )


def test_records_match_sql(spark, any_corpus):
    assert_matches_sql(
        queries.warc_round_trip(spark, any_corpus), "warc_round_trip", any_corpus
    )


def test_restores_all_payloads_including_revisit_records(spark, tmp_path, odd_corpus):
    write_warc(
        spark.read.parquet(f"{odd_corpus}/pages.parquet"), str(tmp_path / "archives")
    )
    restored = collect_sorted_tuples(
        restore_pages(read_warc(spark, str(tmp_path / "archives"))),
        "page_id",
        "html",
        "url",
    )
    expected = sort_rows(
        (page_id, html or "") for page_id, _, html in read_rows(odd_corpus, "pages")
    )
    assert [row[:2] for row in restored] == expected
    urls = {page_id: url for page_id, _, url in restored}
    assert (urls[3], urls[11]) == (
        "about:blank",
        "x://%C3%89.example.net/fr/%0D%0AA:%20b",
    )


def test_standard_decoder_reads_archives_using_embedded_dictionary(archives):
    paths = list(archives.glob("*.warc.zst"))
    decoded = (
        decoder.stream_reader(io.BytesIO(data)).readall()
        for decoder, data in map(split_archive, paths)
    )
    content = b"".join(decoded)
    assert len(paths) > 4 and all(path.stat().st_size < 16_000 for path in paths)
    assert (
        content.count(b"WARC/1.1\r\n")
        == content.count(b"WARC-Date: 2026-05-16T12:00:00Z\r\n")
        == 301
    )


def test_record_is_single_frame_and_dictionary_improves_compression(spark, archives):
    records = {
        row["page_id"]: row for row in collect_dicts(read_warc(spark, str(archives)))
    }

    def decompress_record(row):
        decoder, data = split_archive(row["archive"].removeprefix("file:"))
        return decoder.decompress(
            data[row["offset"] : row["offset"] + row["length"]], allow_extra_data=False
        )

    assert decompress_record(records[7]).endswith(records[7]["payload"] + b"\r\n\r\n")
    assert (
        records[7]["length"]
        < len(zstandard.compress(decompress_record(records[7]))) / 2
    )
    assert (
        f"WARC-Refers-To: {records[0]['record_id']}\r\n".encode()
        in decompress_record(records[300])
    )
    assert len({row["record_id"] for row in records.values()}) == 301


def test_detects_truncated_and_corrupted_data(archives):
    # The corruption is injected for this test.
    data = next(archives.glob("*.warc.zst")).read_bytes()
    with pytest.raises(ValueError, match="ends within"):
        list(warc_format.read_frames(data[:-20]))
    with pytest.raises(zstandard.ZstdError):
        list(warc_format.read_frames(data[:-10] + bytes([data[-10] ^ 1]) + data[-9:]))
    record = warc_format.build_response_record(
        1, "http://example.org/", b"payload", "2026-05-16T12:00:00Z"
    )
    with pytest.raises(ValueError, match="digest"):
        warc_format.parse_record(record.replace(b"\r\npayload", b"\r\nPayload"))


def test_write_fails_if_output_directory_exists(spark, archives):
    with pytest.raises(Exception, match="already exists"):
        write_warc(make_corpus_df(spark, "pages", []), str(archives))
