"""Incremental load of silver customers using a high watermark on the update timestamp.

This needs only the source's own timestamps and reads only recent rows. The trade-off is drift: late records
older than the watermark are missed, and customers who become invalid are never deleted. ``build_models`` has
neither limitation; ``operators.changes.drift`` finds the incorrect rows in a table loaded this way.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.entities import CUSTOMERS
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.models.staging import stage_customers
from tillhouse.operators.latest import latest_rows
from tillhouse.storage.table import Table


def stage_customers_from_watermark(
    table: Table, versions: DataFrame, run_time: datetime, full_refresh: bool = False
) -> Table:
    """Stage and upsert the customer versions at or after the watermark, then advance it to their latest timestamp.

    The first run and a full refresh process all versions and overwrite the table.
    """
    rebuild = full_refresh or not table.exists()
    watermark = None if rebuild else table.progress.get("mark")
    if watermark:
        versions = versions.filter(
            col("_updated_at")
            >= timestamp_ntz_literal(datetime.fromisoformat(watermark))
        )
    max_updated_at = versions.agg(F.max("_updated_at")).first()[0]
    staged_df = stage_customers(latest_rows(versions, CUSTOMERS.keys), run_time)
    write = table.replace if rebuild else table.merge
    return write(
        staged_df, mark=max_updated_at.isoformat() if max_updated_at else watermark
    )
