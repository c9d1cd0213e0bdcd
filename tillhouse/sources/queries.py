"""Queries that run the extracts and file loads from scratch on an exported folder of raw tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.dataset import LAST_RUN, Dataset
from tillhouse.entities import CUSTOMERS, ORDERS
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.operators.frames import union_all
from tillhouse.sources.campaigns import HEADER_IS_VALID, Campaigns
from tillhouse.sources.csv_files import list_files, open_all_file_batches
from tillhouse.sources.landing import get_checkpoint, land, landing_table
from tillhouse.sources.line_archive import RestoredFiles
from tillhouse.sources.seeds import Seeds, load_seed
from tillhouse.storage.warehouse import Warehouse

MID_MONTH = datetime(2026, 1, 16)


def extract_since_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer changes from an initial extract, each with the resulting checkpoint.

    The checkpoint is the latest extracted change time, not wall-clock time, so changes made mid-run are not skipped.
    """
    landing = land(
        Warehouse.temporary(spark), CUSTOMERS, Dataset(spark, data_dir).feed(CUSTOMERS)
    )
    return (
        landing.read()
        .drop("run_no")
        .withColumn("next_checkpoint", timestamp_ntz_literal(get_checkpoint(landing)))
    )


def landing_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order landing table after three extracts: one at mid-month and two over the full feed.

    Each extract resumes from the previous checkpoint, so no row lands twice and the third is a no-op.
    """
    warehouse = Warehouse.temporary(spark)
    feed = Dataset(spark, data_dir).feed(ORDERS)
    mid_month_feed = feed.filter(col("_loaded_at") < timestamp_ntz_literal(MID_MONTH))
    for run_no, feed_snapshot in enumerate([mid_month_feed, feed, feed], start=1):
        land(warehouse, ORDERS, feed_snapshot, run_no=run_no)
    return landing_table(warehouse, ORDERS).read()


def campaign_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaign files that arrived after the last run, with their headers and data line counts.

    Older files are filtered out of the listing and never opened, so the cost scales with the new files only.
    """
    files = _restore_campaign_files(spark, data_dir).deliver()
    new_files_df = list_files(spark, files.inbox).filter(
        col("modified_at") > timestamp_ntz_literal(LAST_RUN)
    )
    metadata_df = files.with_real_names(
        union_all(batch.described for batch in open_all_file_batches(new_files_df))
    )
    return metadata_df.selectExpr(
        "file_name",
        "modified_at",
        "header",
        "data_lines",
        f"{HEADER_IS_VALID} AS header_ok",
    )


def campaign_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed contact records from all campaign files.

    Each file is loaded as a unit: resending it replaces that campaign without affecting the others.
    """
    files = _restore_campaign_files(spark, data_dir).deliver()
    campaigns = Campaigns(Warehouse.temporary(spark)).load_new(files.inbox)
    return files.with_real_names(campaigns.contacts.read()).drop("folder")


def campaign_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected campaign lines, each with its rejection reason.

    Lines are kept verbatim so the sender can fix them. Every data line in a file is either loaded or rejected.
    """
    files = _restore_campaign_files(spark, data_dir).deliver()
    campaigns = Campaigns(Warehouse.temporary(spark)).load_new(files.inbox)
    return files.with_real_names(campaigns.rejects.read()).drop("folder")


def campaign_prefix_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load ledger for campaign files in monthly subfolders after three runs.

    The first run sees only the second half of each month, so the second finds older files alongside those already
    loaded. The third is a no-op.
    """
    files = _restore_campaign_files(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    for run_no, condition in enumerate(
        ["day(modified_at) >= 16", "day(modified_at) < 16", "false"], start=1
    ):
        files.deliver(condition, folder="left(string(modified_at), 7)")
        Campaigns(warehouse).load_new(files.inbox, run_no=run_no)
    return files.with_real_names(Campaigns(warehouse).accounts())


def seed_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manually maintained lookup file as a typed table."""
    file_columns = {
        "file_name": lit("lookup.csv"),
        "modified_at": timestamp_ntz_literal(LAST_RUN),
    }
    folder = (
        RestoredFiles(Dataset(spark, data_dir).lookup_lines().withColumns(file_columns))
        .deliver()
        .inbox
    )
    return load_seed(Warehouse.temporary(spark), "lookup", folder).read()


def seeds_by_column_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the campaign files as seeds, taking columns from each file's header and resolving types by name."""
    files = _restore_campaign_files(spark, data_dir).deliver()
    seeds = Seeds(Warehouse.temporary(spark), "campaigns").load(files.inbox)
    return files.with_real_names(seeds.rows.read()).drop("folder")


def _restore_campaign_files(spark: SparkSession, data_dir: str) -> RestoredFiles:
    return RestoredFiles(Dataset(spark, data_dir).campaign_lines())
