"""Ingest marketing campaigns from an inbox directory and its subdirectories, one CSV file of contacts per campaign."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from tillhouse.entities import ID, INTEGER, MONEY, TEXT, TIME, build_schema
from tillhouse.functions.money import MONEY_TOTAL_TYPE, zero_if_null
from tillhouse.session import run_in_parallel
from tillhouse.sources.csv_files import (
    BY_FILE,
    FILE_KEY,
    CsvFiles,
    list_files,
    iter_file_batches,
    typed_by_position,
)
from tillhouse.storage.warehouse import Warehouse

CONTACT_COLUMNS = {
    "id": ID,
    "customer_id": ID,
    "channel": TEXT,
    "amount": MONEY,
    "created_at": TIME,
}
CONTACT_SCHEMA = build_schema(**CONTACT_COLUMNS)
HEADER_IS_VALID = f"header <=> '{','.join(CONTACT_COLUMNS)}'"
FILE_OUTCOME_SQL = f"""
CASE WHEN NOT is_readable THEN 'unreadable' WHEN header IS NULL THEN 'empty'
     WHEN {HEADER_IS_VALID} THEN 'loaded' ELSE 'refused' END"""


class Campaigns:
    """Manages loaded ``contacts`` and quarantined ``rejects``, partitioned by file, and a ``ledger`` of processed files.

    A file is identified by its ``folder`` relative to the inbox and its ``file_name``.
    """

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.contacts = warehouse.table(
            "landing", "campaigns", partition_by=BY_FILE, clustered=True
        )
        self.rejects = warehouse.table(
            "quarantine", "campaign_lines", partition_by=BY_FILE, clustered=True
        )
        self.ledger = warehouse.table("landing", "campaign_files", keys=FILE_KEY)

    def create(self) -> "Campaigns":
        key_types = dict.fromkeys(FILE_KEY, TEXT)
        self.contacts.create(build_schema(**key_types, **CONTACT_COLUMNS))
        self.rejects.create(build_schema(**key_types, line_text=TEXT, reason=TEXT))
        self.ledger.create(
            build_schema(
                **key_types,
                modified_at=TIME,
                size=ID,
                run_no=INTEGER,
                outcome=TEXT,
                data_lines=ID,
            )
        )
        return self

    def load_new(
        self, inbox: str, line_end: str | None = "\n", run_no: int | None = None
    ) -> "Campaigns":
        return self.load(list_files(self.spark, inbox), line_end, run_no)

    def load(
        self, listing: DataFrame, line_end: str | None = "\n", run_no: int | None = None
    ) -> "Campaigns":
        """Load listed files of any age, skipping those already in the ledger with the same modification time and size.

        Malformed lines and files with an invalid header are quarantined; unreadable files are flagged in the ledger.
        Reloading a file overwrites only its own partitions. The ledger is updated last, after the file's lines are
        persisted. ``run_no`` defaults to one more than the number of the last run that found a file.
        """
        run_no = run_no or self.ledger.progress.get("run_no", 0) + 1
        pending_files = listing.join(
            self.create().ledger.read(), [*FILE_KEY, "modified_at", "size"], "anti"
        )
        for batch in iter_file_batches(pending_files, line_end):
            self._store_lines(batch)
            entries = batch.described.withColumns(
                {"run_no": lit(run_no), "outcome": expr(FILE_OUTCOME_SQL)}
            )
            self.ledger.merge(entries.select(*self.ledger.schema.names), run_no=run_no)
        return self

    def accounts(self) -> DataFrame:
        """Return each file's ledger entry with its loaded row count, total amount and rejected row count."""
        loaded = (
            self.contacts.read()
            .groupBy(*FILE_KEY)
            .agg(expr("count(*) loaded"), expr("sum(amount) amount"))
        )
        rejected = (
            self.rejects.read().groupBy(*FILE_KEY).agg(count("*").alias("rejected"))
        )
        file_stats = (
            self.ledger.read()
            .join(loaded, FILE_KEY, "left")
            .join(rejected, FILE_KEY, "left")
        )
        return file_stats.select(
            *FILE_KEY,
            "run_no",
            "outcome",
            zero_if_null("loaded").alias("loaded_rows"),
            zero_if_null("amount").cast(MONEY_TOTAL_TYPE).alias("amount_total"),
            zero_if_null("rejected").alias("rejected_rows"),
        )

    def _store_lines(self, batch: CsvFiles) -> None:
        def parse_contacts(lines: DataFrame) -> DataFrame:
            parsed = typed_by_position(lines, CONTACT_SCHEMA)
            return parsed.withColumn(
                "reason", expr(f"IF({HEADER_IS_VALID}, reason, 'header')")
            )

        records = batch.records(parse_contacts)
        outputs = {
            self.contacts: records.filter("reason IS NULL").select(
                *FILE_KEY, *CONTACT_COLUMNS
            ),
            self.rejects: records.filter("reason IS NOT NULL").select(
                *FILE_KEY, "line_text", "reason"
            ),
        }
        partitions = self.contacts.partitions_of(batch.described.filter("is_readable"))
        run_in_parallel(
            self.spark,
            lambda table: table.replace_partitions(partitions, outputs[table]),
            outputs,
        )
