import gzip
import io
import random
from datetime import UTC, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pointshoal.llm import (
    deduplicate_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from pointshoal.llm.warc import resolve_executor_url
from pointshoal.llm.warc_records import (
    decode_record,
    encode_record,
    iter_gzip_members,
    build_http_headers,
)
from pointshoal.operators.relational import create_literal_df
from tests.llm.support import sort_rows, generate_text, with_conflicting_columns
from tests.support import collect_sorted

SCHEMA = "page_id long, url string, html string"
LONG_PAGE = generate_text(1, 200_000)
# Each tuple is (page_id, url, html, expected record_type, expected refers_to).
PAGES = [
    (7, "http://a.example/7", "same 😀", "revisit", 3),
    (3, "http://a.example/3", "same 😀", "response", None),
    (3, "http://a.example/3", "same 😀", "revisit", 3),
    (None, "http://a.example/", "same 😀", "revisit", 3),
    (4, None, None, "response", None),
    (5, "http://a.example/é x\r\nWARC-Type: other", "", "revisit", 4),
    (
        6,
        "http://b.example/",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
        "response",
        None,
    ),
    (8, "http://b.example/8", LONG_PAGE, "response", None),
    (9, "http://b.example/9", LONG_PAGE, "revisit", 8),
]


@given(st.lists(st.binary(max_size=200), max_size=5))
def test_records_round_trip(payloads):
    encoded = [
        encode_record({"WARC-Type": "response"}, build_http_headers(payload) + payload)
        for payload in payloads
    ]
    members = list(iter_gzip_members(io.BytesIO(b"".join(encoded))))
    assert [decode_record(record)[2] for _, _, record in members] == payloads
    assert [
        b"".join(encoded)[offset : offset + size] for offset, size, _ in members
    ] == encoded


def test_rejects_truncated_archive():
    with pytest.raises(ValueError, match="ends inside"):
        list(iter_gzip_members(io.BytesIO(encode_record({}, b"block")[:-3])))


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    crawl_dir = str(tmp_path_factory.mktemp("warc") / "first crawl")
    pages = with_conflicting_columns(
        create_literal_df(spark, SCHEMA, [page[:3] for page in PAGES]),
        "payload",
        "archive",
    )
    write_archives(pages.repartition(3), crawl_dir, datetime(2024, 5, 6, tzinfo=UTC))
    return crawl_dir


def test_deduplicated_archives_store_each_payload_once_and_restore_all_pages(
    spark, crawl, tmp_path
):
    deduplicate_archives(spark, crawl, str(tmp_path))
    records = resolve_revisits(read_archives(spark, str(tmp_path)))
    expected = [
        (page_id, record_type, refers_to, (html or "").encode())
        for page_id, _, html, record_type, refers_to in PAGES
    ]
    assert collect_sorted(
        records, "page_id", "record_type", "refers_to", "payload"
    ) == sort_rows(expected)
    headers = records.drop("payload").collect()
    assert len({record.record_id for record in headers}) == len(PAGES)
    assert {record.date for record in headers} == {"2024-05-06T00:00:00Z"}
    assert {"about:blank", "http://a.example/%C3%A9%20x%0D%0AWARC-Type:%20other"} < {
        record.url for record in headers
    }

    archives = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    ]
    assert len(archives) == 3 and all(
        archive.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo") for archive in archives
    )
    assert b"".join(archives).count("same 😀".encode()) == 1
    assert (
        b"".join(archives).count(b"WARC-Refers-To-Target-URI: http://a.example/3\r\n")
        == 3
    )


def test_payloads_below_min_bytes_can_be_deduplicated_in_later_pass(
    spark, crawl, tmp_path
):
    deduplicate_archives(spark, crawl, f"{tmp_path}/large", min_bytes=10)
    assert collect_sorted(
        read_archives(spark, f"{tmp_path}/large").filter("record_type = 'revisit'"),
        "page_id",
    ) == [(9,)]
    deduplicate_archives(spark, f"{tmp_path}/large", f"{tmp_path}/all")
    assert (
        read_archives(spark, f"{tmp_path}/all")
        .filter("record_type = 'revisit'")
        .count()
        == 5
    )


def test_revisits_of_random_pages_match_reference_implementation(spark, tmp_path):
    rng, first_id_by_html = random.Random(0), {}
    pages = [
        (page_id, f"http://c.example/{page_id}", "é" * rng.randrange(25))
        for page_id in range(-50, 150)
    ]
    write_archives(
        create_literal_df(spark, SCHEMA, pages).repartition(5), f"{tmp_path}/crawl"
    )
    deduplicate_archives(spark, f"{tmp_path}/crawl", f"{tmp_path}/kept", min_bytes=6)
    records = resolve_revisits(
        with_conflicting_columns(read_archives(spark, f"{tmp_path}/kept"), "Refers_To")
    )

    expected = []
    for page_id, _, html in pages:
        original_id = (
            first_id_by_html.setdefault(html, page_id)
            if len(html.encode()) >= 6
            else page_id
        )
        expected.append(
            (
                page_id,
                None if original_id == page_id else original_id,
                html.encode(),
                "own",
            )
        )
    assert collect_sorted(records, "page_id", "refers_to", "payload", "key") == expected


@pytest.mark.parametrize(
    ("folder", "url"),
    [
        ("s3a://bucket/first crawl/", "s3://bucket/first%20crawl"),
        (
            "wasbs://box@account.blob.core.windows.net/crawl",
            "abfss://box@account.blob.core.windows.net/crawl",
        ),
        ("hdfs://names:8020/crawl", "hdfs://names:8020/crawl"),
        ("/mount/crawl", "file:/mount/crawl"),
    ],
)
def test_resolve_executor_url_maps_storage_schemes(spark, folder, url):
    assert resolve_executor_url(spark, folder).replace(":///", ":/") == url


def test_unsupported_storage_scheme_fails_fast(spark):
    with pytest.raises(ValueError, match="cannot be kept on ftp"):
        write_archives(create_literal_df(spark, SCHEMA), "ftp://files.example/crawl")
    with pytest.raises(ValueError, match="cannot be kept on ftp"):
        read_archives(spark, "ftp://files.example/crawl")


def test_rejects_non_empty_output_directory(spark, crawl):
    with pytest.raises(FileExistsError):
        write_archives(create_literal_df(spark, SCHEMA), crawl)


def test_empty_input_returns_no_records(spark, tmp_path):
    write_archives(create_literal_df(spark, SCHEMA), f"{tmp_path}/crawl")
    deduplicate_archives(spark, f"{tmp_path}/crawl", f"{tmp_path}/archives")
    assert (
        resolve_revisits(read_archives(spark, f"{tmp_path}/archives")).collect() == []
    )
