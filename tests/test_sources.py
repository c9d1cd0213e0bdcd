"""Test that extracts and file loads ingest data exactly once, even when interrupted or rerun.

All CSV lines, including the malformed ones, are synthetic test data.
"""

import gzip
import os
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    order,
    stopping_at_commit,
)
from tillhouse.dataset import Dataset
from tillhouse.entities import ORDERS
from tillhouse.sources import csv_files, queries, sql
from tillhouse.sources.campaigns import Campaigns
from tillhouse.sources.landing import Capture, get_checkpoint, land, landing_table
from tillhouse.sources.line_archive import RestoredFiles
from tillhouse.sources.seeds import Seeds, load_seed
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.loads import ingest_campaigns
from tillhouse.streaming.runtime import drain

JANUARY = [datetime(2026, 1, 1) + timedelta(days=days) for days in range(10)]
HEADER = "id,customer_id,channel,amount,created_at"


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "in box"
    folder.mkdir()
    return folder


@pytest.fixture(params=["batch", "stream"])
def load(request, warehouse, inbox):
    """Return a function that ingests new inbox files using the nightly batch load or the streaming job."""

    def run_load() -> Campaigns:
        if request.param == "batch":
            return Campaigns(warehouse).load_new(str(inbox))
        drain(ingest_campaigns(warehouse, str(inbox)))
        return Campaigns(warehouse)

    return run_load


def write_source_file(
    path: Path, modified_at: datetime, *lines: str, line_end: str = "\n"
) -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(line_end.join(lines).encode())
    os.utime(path, (0, modified_at.replace(tzinfo=timezone.utc).timestamp()))


def test_extract_interrupted_before_checkpoint_creates_no_duplicates(spark, warehouse):
    rows = [
        order(1, JANUARY[1]),
        order(2, JANUARY[2]),
        order(2, JANUARY[2]),
        order(None, JANUARY[3]),
    ]
    land(warehouse, ORDERS, create_df(spark, rows[:1], ORDERS.feed_schema))
    feed_df = create_df(spark, rows, ORDERS.feed_schema)
    with stopping_at_commit("order_feed"):
        land(warehouse, ORDERS, feed_df)
    assert get_checkpoint(landing_table(warehouse, ORDERS)) == JANUARY[1]
    for _ in range(2):
        landing = land(warehouse, ORDERS, feed_df)
        assert_same_rows(landing.read().drop("run_no"), rows)
        assert get_checkpoint(landing) == JANUARY[3]


def test_empty_run_increments_run_number(spark, tmp_path):
    second_run_rows = [order(1, datetime(2026, 1, 20))]
    create_df(spark, second_run_rows, ORDERS.feed_schema).write.parquet(
        str(tmp_path / "order_feed.parquet")
    )
    assert_same_rows(
        queries.landing_append(spark, str(tmp_path)), [(*second_run_rows[0], 2)]
    )


@pytest.mark.parametrize(
    "capture, landed", [(Capture.CHANGE_TIME, [1]), (Capture.ARRIVAL_TIME, [1, 2])]
)
def test_only_arrival_time_mode_captures_late_changes(
    spark, warehouse, capture, landed
):
    rows = [order(1, JANUARY[5]), order(2, JANUARY[2], loaded_at=JANUARY[6])]
    land(warehouse, ORDERS, create_df(spark, rows[:1], ORDERS.feed_schema), capture)
    landing = land(
        warehouse, ORDERS, create_df(spark, rows, ORDERS.feed_schema), capture
    )
    assert sorted(row.order_id for row in landing.read().collect()) == landed


def test_campaign_reload_replaces_rows_and_skips_unchanged_files(warehouse, inbox):
    write_source_file(
        inbox / "a.csv", JANUARY[0], HEADER, "1,1,ad,1,", "1,1,ad,1,", "cut short"
    )
    write_source_file(inbox / "b.csv", JANUARY[1], HEADER, "2,1,ad,1,", "cut short")
    write_source_file(inbox / "c.csv", JANUARY[1], HEADER, "3,1,ad,1,")
    Campaigns(warehouse).load_new(str(inbox))

    write_source_file(
        inbox / "a.csv",
        JANUARY[0],
        "this content must not be seen".ljust((inbox / "a.csv").stat().st_size),
    )
    write_source_file(inbox / "b.csv", JANUARY[2], HEADER, "2,1,ad,1,", "22,1,ad,1,")
    write_source_file(inbox / "c.csv", JANUARY[2], "wrong,header", "3,1,ad,1,")
    campaigns = Campaigns(warehouse).load_new(str(inbox))
    expected = [("a.csv", 1), ("a.csv", 1), ("b.csv", 2), ("b.csv", 22)]
    assert_same_rows(campaigns.contacts.read().select("file_name", "id"), expected)
    expected = [("a.csv", "cut short", "field_count"), ("c.csv", "3,1,ad,1,", "header")]
    assert_same_rows(campaigns.rejects.read().drop("folder"), expected)

    folders = campaigns.contacts.folders
    assert campaigns.load_new(str(inbox)).contacts.folders == folders


def test_incremental_loads_validate_and_record_every_file_in_subfolders(load, inbox):
    write_source_file(inbox / "jan" / "a.csv", JANUARY[5], HEADER, "1,1,ad,1,")
    load()
    write_source_file(
        inbox / "jan" / "b.csv",
        JANUARY[6],
        "customer_id,id,channel,amount,created_at",
        "1,2,ad,1,",
    )
    load()
    write_source_file(
        inbox / "jan" / "c [50%20 + é*].csv", JANUARY[7], HEADER, "3,1,ad,1,", HEADER
    )
    write_source_file(
        inbox / "year=2020" / "a.csv", datetime(2020, 1, 1), HEADER, "4,1,ad,2,"
    )
    expected = [
        ("jan", "a.csv", 1, "loaded", 1, 1, 0),
        ("jan", "b.csv", 2, "refused", 0, 0, 1),
    ]
    expected += [
        ("jan", "c [50%20 + é*].csv", 3, "loaded", 1, 1, 1),
        ("year=2020", "a.csv", 3, "loaded", 1, 2, 0),
    ]
    assert_same_rows(load().accounts(), expected)


def test_unreadable_files_are_recorded_without_failing_load(load, inbox, monkeypatch):
    monkeypatch.setattr(csv_files, "FILES_AT_ONCE", 2)
    content = "\n".join(
        [HEADER, *(f"{row_id},1,ad,1," for row_id in range(20_000))]
    ).encode()
    for name, data in {
        "cut": gzip.compress(content)[:-900],
        "good": gzip.compress(content),
        "plain": content,
    }.items():
        (inbox / f"{name}.csv.gz").write_bytes(data)
    expected = [
        ("cut.csv.gz", "unreadable", 0),
        ("good.csv.gz", "loaded", 20_000),
        ("plain.csv.gz", "unreadable", 0),
    ]
    assert_same_rows(
        load().accounts().select("file_name", "outcome", "loaded_rows"), expected
    )


def test_interrupted_campaign_load_completes_on_retry(warehouse, inbox):
    write_source_file(inbox / "a.csv", JANUARY[0], HEADER, "1,1,ad,1,", "x,1,ad,1,")
    with stopping_at_commit("campaign_lines"):
        Campaigns(warehouse).load_new(str(inbox))
    campaigns = Campaigns(warehouse).load_new(str(inbox))
    assert (campaigns.contacts.read().count(), campaigns.rejects.read().count()) == (
        1,
        1,
    )


def test_input_splits_do_not_affect_loaded_rows(spark, odd, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 7000)
    files = RestoredFiles(Dataset(session, odd.folder).campaign_lines()).deliver()
    campaigns = Campaigns(Warehouse(session, str(tmp_path))).load_new(files.inbox)
    for table, expected_sql in (
        (campaigns.contacts, sql.CAMPAIGN_LOAD),
        (campaigns.rejects, sql.CAMPAIGN_REJECTS),
    ):
        assert_matches_sql(
            files.with_real_names(table.read()).drop("folder"), expected_sql, odd.folder
        )


def test_loads_files_with_different_line_endings(warehouse, inbox):
    for name, line_end in (("unix.csv", "\n"), ("windows.csv", "\r\n")):
        write_source_file(
            inbox / name,
            JANUARY[0],
            HEADER,
            "1,2,ad,0.5,2026-01-02 00:00:00",
            "",
            line_end=line_end,
        )
    campaigns = Campaigns(warehouse).load_new(str(inbox), line_end=None)
    contacts_df = campaigns.contacts.read().select("file_name", "created_at")
    assert_same_rows(
        contacts_df, [("unix.csv", JANUARY[1]), ("windows.csv", JANUARY[1])]
    )


def test_line_ending_is_configurable(warehouse, inbox):
    write_source_file(
        inbox / "a.csv",
        JANUARY[0],
        HEADER,
        "1,2,ad,0.5,2026-01-02 00:00:00",
        "",
        line_end="\r\n",
    )
    campaigns = Campaigns(warehouse).load_new(str(inbox), line_end="\r\n")
    assert campaigns.contacts.read().collect() == [
        ("", "a.csv", 1, 2, "ad", Decimal("0.50"), JANUARY[1])
    ]


def test_seed_load_overwrites_target_and_quarantine_tables(warehouse, inbox):
    write_source_file(inbox / "rates.csv", JANUARY[0], "1,1,", "1,1,", "2,n/a,")
    assert load_seed(warehouse, "rates", str(inbox)).read().collect() == [(1, 1, None)]
    assert warehouse.table("quarantine", "seed_rates").read().collect() == [
        ("rates.csv", "2,n/a,", "amount")
    ]
    write_source_file(inbox / "rates.csv", JANUARY[0], "id,amount,created_at", "2,2,")
    assert load_seed(warehouse, "rates", str(inbox)).read().collect() == [(2, 2, None)]
    assert warehouse.table("quarantine", "seed_rates").read().isEmpty()


def test_seed_columns_are_derived_from_each_file_header(warehouse, inbox):
    write_source_file(inbox / "a.csv", JANUARY[0], 'note,"id"', '"x, y",007', ",x")
    write_source_file(inbox / "b.csv", JANUARY[0], "amount,ID,odd.name", "1.5,007,")
    write_source_file(inbox / "c.csv", JANUARY[0], "id,id", "1,1")
    seeds = Seeds(warehouse, "lookups").load(str(inbox))
    write_source_file(inbox / "b.csv", JANUARY[0], "amount,ID,odd.name", "2.5,007,")
    seeds.load(str(inbox))
    assert [row.asDict() for row in seeds.read("a.csv").collect()] == [
        {"note": "x, y", "id": 7}
    ]
    assert [row.asDict() for row in seeds.read("b.csv").collect()] == [
        {"amount": 2.5, "ID": "007", "odd.name": None}
    ]
    assert_same_rows(
        seeds.rejects.read().drop("folder"),
        [("a.csv", ",x", "id"), ("c.csv", "1,1", "header")],
    )
    with pytest.raises(FileNotFoundError):
        seeds.read("c.csv")
