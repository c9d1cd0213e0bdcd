"""Restore text files from a table with one row per line, so that they can be reloaded.

An original file name may be too long for the file system, or look like that of a hidden or compressed file. Each file
is therefore stored under a hashed name, and ``with_real_names`` restores the original name in the loaded data.
"""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillhouse.entities import ID, TEXT, TIME, build_schema
from tillhouse.operators.joins import lookup
from tillhouse.storage.files import HadoopFileSystem
from tillhouse.storage.scratch import materialize, new_scratch_path

LINE_SCHEMA = build_schema(file_name=TEXT, line_no=ID, modified_at=TIME, line_text=TEXT)
STORED_NAME_EXPR = "sha2(file_name, 256) || '.csv' AS stored_name"


class RestoredFiles:
    """Restores every file in the table, staging them in scratch space until ``deliver`` moves them to ``inbox``."""

    def __init__(self, lines_df: DataFrame):
        spark = lines_df.sparkSession
        self.inbox = new_scratch_path(spark)
        self._waiting = new_scratch_path(spark)
        self._files = HadoopFileSystem(spark, self.inbox)
        self._files.make_folder(self.inbox)
        modified_times_df = lines_df.groupBy("file_name").agg(
            F.max("modified_at").alias("modified_at")
        )
        self.listing = materialize(modified_times_df.selectExpr("*", STORED_NAME_EXPR))

        # Prepend a blank line, which loaders ignore, so the text reader does not strip a BOM from the header.
        blank_lines_df = self.listing.selectExpr(
            "stored_name", "NULL AS line_no", "'' AS line_text"
        )
        (
            lines_df.selectExpr(STORED_NAME_EXPR, "line_no", "line_text")
            .unionByName(blank_lines_df)
            .repartition("stored_name")
            .sortWithinPartitions("stored_name", "line_no")
            .drop("line_no")
            .write.partitionBy("stored_name")
            .text(self._waiting)
        )

    def deliver(
        self, condition: Column | str = "true", folder: str = "''"
    ) -> "RestoredFiles":
        """Move the files in ``listing`` that match ``condition`` to the inbox, restoring their modification times.

        ``folder`` is a SQL expression for the target subfolder.
        """

        def move(file: Row) -> None:
            (part_file,) = self._files.matching(
                self._waiting, f"stored_name={file.stored_name}/part-*"
            )
            self._files.set_modified(f"{self._waiting}/{part_file}", file.modified_at)
            self._files.make_folder(f"{self.inbox}/{file.folder}")
            self._files.move(
                f"{self._waiting}/{part_file}",
                f"{self.inbox}/{file.folder}/{file.stored_name}",
            )

        with ThreadPoolExecutor(8) as pool:
            list(
                pool.map(
                    move,
                    self.listing.filter(condition)
                    .withColumn("folder", expr(folder))
                    .toLocalIterator(),
                )
            )
        return self

    def with_real_names(self, df: DataFrame) -> DataFrame:
        names_df = self.listing.selectExpr(
            "stored_name AS file_name", "file_name AS real_name"
        )
        return (
            lookup(df, names_df, "file_name")
            .withColumn("file_name", col("real_name"))
            .select(*df.columns)
        )
