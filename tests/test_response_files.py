"""Test that response files are ingested into raw tables and bad files do not affect valid ones."""

import gzip
import os
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import substring_index

from ledgerlake.plans.ingest import price_pages_ingest, response_files_ingest
from ledgerlake.sinks.warehouse import Warehouse
from ledgerlake.sources.raw_tables import RawTables
from ledgerlake.sources.responses import RESPONSE_FORMATS
from tests.builders import collect_row_set, make_timestamp
from tests.comparison import assert_same_rows, compute_expected_rows

BODY = '{"results": [],\r\n "note": "é😀 "}\n'.encode()


def write_file(path, content: bytes):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (make_timestamp(3).timestamp(),) * 2)


def test_file_ingestion_matches_source_tables_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    input_dir = tmp_path / "fetched [july] 100%"
    output_dir = str(tmp_path / "raw")
    for source in RESPONSE_FORMATS:
        rows = pq.read_table(f"{awkward_dir}/{source.table}.parquet").to_pylist()
        for index, row in enumerate(rows):
            body = (row.pop("body") or "").encode()
            name = "/".join(
                f"{k}={quote(str(v), '')}" for k, v in row.items() if v is not None
            )
            extension, content = (
                (".json.gz", gzip.compress(body)) if index % 2 else (".json", body)
            )
            write_file(input_dir / source.table / f"{name}{extension}", content)
    for _ in range(2):
        response_files_ingest(spark, str(input_dir), output_dir)
    for source in RESPONSE_FORMATS:
        expected_df = (
            RawTables(spark, awkward_dir)[source.table].fillna({"body": ""}).distinct()
        )
        assert collect_row_set(
            RawTables(spark, output_dir)[source.table]
        ) == collect_row_set(expected_df)
    decoded = price_pages_ingest(spark, output_dir).toArrow()
    assert_same_rows(decoded, compute_expected_rows("price_pages_ingest", awkward_dir))


def test_bad_files_are_quarantined_until_fixed(spark, tmp_path):
    compressed = gzip.compress(BODY)
    pages_dir = tmp_path / "fetched" / "price_pages"
    multi_member_gzip = gzip.compress(BODY[:9]) + gzip.compress(BODY[9:])
    # Include deliberately invalid response files.
    files = {
        "symbol=A+B/page_id=1.json": (BODY, "readable"),
        "symbol=a/page_id=2.json.gz": (multi_member_gzip, "readable"),
        "symbol=a/page_id=3&fetched_at=2025-07-01T05%3A00%3A00.json": (b"", "missing"),
        "symbol=a/page_id=4.json": (b"\xff\xfe<html>", "malformed"),
        "symbol=a/page_id=5.json.gz": (compressed[:-1], "corrupt"),
        "symbol=a/page_id=6.json.gz": (compressed[:-8] + bytes(8), "corrupt"),
        "symbol=a/page_id=7.json.gz": (BODY, "corrupt"),
        "symbol=a/page_id=8.json.gz": (b"", "corrupt"),
        "page_id=9.json": (BODY, "misnamed"),
        "symbol=a/page_id=ten.json": (BODY, "misnamed"),
    }
    for name, (content, _) in files.items():
        write_file(pages_dir / name, content)
    write_file(pages_dir / "notes.txt", b"no response")
    warehouse = Warehouse(spark, str(tmp_path / "raw"))

    def get_quarantined_files():
        relative_path = substring_index("path", "/price_pages/", -1)
        return collect_row_set(
            warehouse.quarantine("response_files").read(), relative_path, "status"
        )

    report_df = response_files_ingest(spark, str(pages_dir.parent), warehouse.folder)
    assert sorted(row.status for row in report_df.collect()) == sorted(
        s for _, s in files.values()
    )
    assert get_quarantined_files() == {
        (name, s) for name, (_, s) in files.items() if s != "readable"
    }
    ingested = (
        RawTables(spark, warehouse.folder)["price_pages"]
        .filter("page_id != 4")
        .toArrow()
    )
    assert [tuple(row.values()) for row in ingested.sort_by("page_id").to_pylist()] == [
        (1, "A+B", make_timestamp(3), BODY.decode()),
        (2, "a", make_timestamp(3), BODY.decode()),
        (3, "a", make_timestamp(5), ""),
    ]

    write_file(pages_dir / "symbol=a/page_id=5.json.gz", compressed)
    response_files_ingest(spark, str(pages_dir.parent), warehouse.folder)
    assert (
        len(get_quarantined_files()) == 7
        and RawTables(spark, warehouse.folder)["price_pages"].count() == 5
    )


def test_missing_input_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        response_files_ingest(spark, str(tmp_path / "nowhere"))
    assert response_files_ingest(spark, str(tmp_path)).collect() == []
