import hashlib
import io
import random
import struct
from collections import Counter
from datetime import UTC, datetime

import pytest
import zstandard

from panelwright.llm.warc import read_warc, restore_pages, write_warc
from panelwright.llm.warc_records import build_record, parse_archive
from tests.compare import make_df, rows
from tests.llm.corpora import generate_text, with_colliding_columns

DATE = "2024-05-06T00:00:00Z"


def pages(spark, values):
    return make_df(spark, "page_id long, url string, html string", values)


def site(num_pages):
    rng = random.Random(11)
    menu = generate_text(rng, 150)
    return [
        (
            n,
            f"https://example.org/{n}",
            f"<html><nav>{menu}</nav>{generate_text(rng, 40)}</html>",
        )
        for n in range(num_pages)
    ]


@pytest.mark.usefixtures("nothing_is_small", "tiny_batches")
def test_edge_case_pages_round_trip_and_large_duplicates_become_revisits(
    spark, tmp_path
):
    # Synthetic page content that looks like a WARC record.
    fake_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    htmls = [None, "", *["é" * 500] * 3, *["y" * 999] * 2, fake_record, "z" * 2**21]
    urls = [
        None,
        "",
        "http://example.org/ä b\r\nWARC-Type: x",
        *["http://example.org/"] * 6,
    ]
    page_rows = [
        *zip(range(9), urls, htmls),
        (3, urls[3], htmls[3]),
        (4, urls[4], htmls[4]),
    ]
    output_dir = str(tmp_path / "an archive")
    write_warc(
        with_colliding_columns(pages(spark, [*page_rows, (None, "u", "no id")])),
        output_dir,
    )

    records_df = read_warc(spark, output_dir)
    metadata_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    assert Counter(rows(records_df, *metadata_columns)) == Counter(
        (page_id, len(payload), hashlib.sha1(payload).hexdigest())
        + (("revisit", 4) if page_id in (2, 3) else ("response", None))
        for page_id, payload in (
            (page_id, (html or "").encode()) for page_id, _, html in page_rows
        )
    )
    restored_df = restore_pages(records_df)
    assert rows(restored_df, "page_id", "html") == sorted(
        (page_id, html or "") for page_id, _, html in page_rows
    )
    assert rows(restored_df, "page_id", "url")[:3] == [
        (0, "urn:page:0"),
        (1, "urn:page:1"),
        (2, "http://example.org/%C3%A4%20b%0D%0AWARC-Type:%20x"),
    ]


def test_each_record_is_a_zstd_frame_using_the_archive_dictionary(spark, tmp_path):
    page_rows = site(600)
    warc_date = datetime(2024, 5, 6, tzinfo=UTC)
    index = rows(
        write_warc(
            pages(spark, page_rows),
            str(tmp_path),
            1000,
            warc_date,
            archive_bytes=20_000,
        )
    )
    assert len(index) == 600 and len({archive for _, archive, *_ in index}) > 8
    for (page_id, archive, offset, length), (_, url, html) in zip(index, page_rows):
        content = (tmp_path / archive).read_bytes()
        magic, size = struct.unpack_from("<II", content)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        frame = content[offset : offset + length]
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert record == build_record(DATE, page_id, url, html.encode())
        assert length < 0.5 * len(zstandard.compress(record))


def test_parse_archive_rejects_corrupt_records():
    # These records are corrupted on purpose.
    record = build_record(DATE, 1, None, b"some payload")
    corrupt_records = {
        "cut short": record[:-6],
        "digest": record.replace(b"some", b"same"),
    }
    for message, corrupt_record in corrupt_records.items():
        with pytest.raises(ValueError, match=message):
            list(parse_archive(io.BytesIO(zstandard.compress(corrupt_record))))


def test_empty_input_writes_no_archives_and_existing_output_is_rejected(
    spark, tmp_path
):
    assert rows(write_warc(pages(spark, []), str(tmp_path))) == []
    assert rows(read_warc(spark, str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, []), str(tmp_path))
