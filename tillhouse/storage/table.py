"""A Parquet-backed table with atomic commits.

    <table>/data/...       immutable data folders written by Spark
    <table>/current.json   the manifest: the schema, the active folders and the writing job's progress

A failed overwrite destroys a plain Parquet folder, so Spark always writes new folders and the manifest is updated
last. After a restart, the rows and the progress are either both visible or both absent. A read is a plain scan. Each
table supports one writer at a time.
"""

from collections.abc import Collection, Mapping, Sequence
from copy import copy
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, concat, concat_ws, expr, lit
from pyspark.sql.types import StructType

from tillhouse.operators.changes import new_rows, old_rows
from tillhouse.operators.frames import create_empty_df
from tillhouse.operators.joins import semi_join
from tillhouse.operators.membership import among, exclude_keys
from tillhouse.storage.files import HadoopFileSystem
from tillhouse.storage.schema_guard import validate_schema
from tillhouse.storage.scratch import materialize
from tillhouse.storage.sizes import is_large

# Below this size, rewriting the whole table is faster than partitioning it.
DIVIDE_ABOVE_BYTES = 2**30
# A key range holds blocks of this many consecutive ids. The blocks wrap around, which bounds the partition count.
IDS_PER_RANGE = 2**20
KEY_RANGES = 4096
# Every merge rewrites the affected partitions. Parquet v2 delta-encodes ids and timestamps, which keeps them small.
COMPACT_PARQUET = {"compression": "zstd", "parquet.writer.version": "v2"}


@dataclass(frozen=True)
class TableManifest:
    """The content of ``current.json``. A table that does not exist yet has no schema."""

    keys: list[str]
    partition_by: dict[str, str]
    ranged: bool
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    progress: dict = field(default_factory=dict)


class Table:
    """A handle to the table stored at ``path``.

    ``keys`` are the unique, non-null merge key columns. ``partition_by`` maps partition column names to SQL
    expressions with short, path-safe values. A ``ranged`` table is also range-partitioned on its first key once it is
    large, which co-locates recent ids and lets key lookups prune partitions. All three are fixed by the first write
    and can be omitted afterwards. Rows are shuffled by partition before writing, unless they are already
    ``clustered``. Extra keyword arguments to the write methods are stored as the table's ``progress``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        partition_by: Mapping[str, str] | None = None,
        ranged: bool = False,
        clustered: bool = False,
    ):
        self.spark = spark
        self.path = path
        self._files = HadoopFileSystem(spark, path)
        self._clustered = clustered
        self._unborn = TableManifest(list(keys), dict(partition_by or {}), ranged)
        self._held: TableManifest | None = None

    @property
    def keys(self) -> list[str]:
        return self._pointer().keys

    @property
    def partition_by(self) -> dict[str, str]:
        return self._pointer().partition_by

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._existing().schema)

    @property
    def progress(self) -> dict:
        return self._pointer().progress

    @property
    def folders(self) -> list[str]:
        return list(map(self._location, self._pointer().folders))

    @property
    def partitions(self) -> set[str]:
        """Partition names, such as ``key_range=7``. An unpartitioned table has one partition with an empty name."""
        return set(map(_get_partition_path, self._pointer().folders))

    def exists(self) -> bool:
        return self._pointer().schema is not None

    def held(self) -> "Table":
        """Return a snapshot pinned to the current manifest, for consistent reads while another job may be writing."""
        snapshot = copy(self)
        snapshot._held = self._existing()
        return snapshot

    def read(
        self, within: DataFrame | None = None, where: str | None = None
    ) -> DataFrame:
        """Read the table, semi-joining to ``within`` on its columns if given. ``where`` may use partition columns."""
        manifest = self._existing()
        rows = self._scan(manifest, manifest.folders)
        if where:
            rows = rows.filter(where)
        if within is not None:
            if (
                "key_range" in manifest.partition_by
                and manifest.keys[0] in within.columns
            ):
                key_ranges = (
                    within.selectExpr(manifest.partition_by["key_range"])
                    .distinct()
                    .collect()
                )
                rows = rows.filter(
                    col("key_range").isin([row[0] for row in key_ranges])
                )
            if is_large(rows):
                rows = among(rows, within)
            elif (
                within.columns == manifest.keys
            ):  # The full key is unique, so it cannot be skewed.
                rows = rows.join(within, manifest.keys, "semi")
            else:
                rows = semi_join(rows, within)
        return _select_schema_columns(manifest, rows)

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        manifest = self._existing()
        folders = [
            folder
            for folder in manifest.folders
            if _get_partition_path(folder) in partitions
        ]
        return _select_schema_columns(manifest, self._scan(manifest, folders))

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the names of the partitions that ``rows`` belong to."""
        segments = [
            concat(lit(f"{name}="), value)
            for name, value in _partition_columns(self._pointer()).items()
        ]
        if not segments:
            return set() if rows.isEmpty() else {""}
        return set(rows.agg(collect_set(concat_ws("/", *segments))).first()[0])

    def create(self, schema: StructType) -> "Table":
        """Create an empty table if it does not exist."""
        return self if self.exists() else self._publish(self._accepting(schema), [], {})

    def replace(self, rows: DataFrame, **progress) -> "Table":
        """Overwrite the table's data and schema. The previous data stays readable until the commit succeeds."""
        manifest = replace(self._pointer(), schema=rows.schema.jsonValue())
        return self._publish(
            manifest, self._write(manifest, self._gathered(manifest, rows)), progress
        )

    def append(self, rows: DataFrame, **progress) -> "Table":
        """Append rows to a table without keys."""
        if self.keys:
            raise ValueError(
                f"{self.path}: a table with keys is merged into, not appended to"
            )
        return self.replace_partitions((), rows, **progress)

    def replace_partitions(
        self,
        partitions: Collection[str],
        rows: DataFrame,
        partition_by: Mapping[str, str] | None = None,
        **progress,
    ) -> "Table":
        """Drop ``partitions`` and add ``rows``. A new ``partition_by`` must be valid for the retained partitions."""
        manifest = self._accepting(rows.schema)
        manifest = replace(
            manifest, partition_by=dict(partition_by or manifest.partition_by)
        )
        return self._swap(
            manifest, partitions, self._gathered(manifest, rows), progress
        )

    def subdivide(
        self, partitions: Collection[str], partition_by: Mapping[str, str]
    ) -> "Table":
        """Split each of ``partitions`` into a few smaller ones by rewriting it under a finer ``partition_by``.

        The new partitioning must also be valid for the retained partitions. Each task splits the files it reads, so
        there is no shuffle.
        """
        manifest = replace(self._existing(), partition_by=dict(partition_by))
        rows = self.read_partitions(partitions).withColumns(
            _partition_columns(manifest)
        )
        return self._swap(manifest, partitions, rows, {})

    def attach(self, location: str, **progress) -> "Table":
        """Register existing Parquet files with an unpartitioned table without keys, leaving the files in place."""
        manifest = self._existing()
        location = HadoopFileSystem(self.spark, location).qualified(location)
        if manifest.keys or manifest.partition_by:
            raise ValueError(
                f"{self.path}: files can only be attached to an undivided table without keys"
            )
        return (
            self
            if location in manifest.folders
            else self._publish(manifest, [*manifest.folders, location], progress)
        )

    def merge(self, rows: DataFrame, **progress) -> "Table":
        """Upsert one row per key. The table's partitioning must depend only on the key."""
        manifest = self._accepting(rows.schema)
        rows = _select_schema_columns(manifest, rows)
        if not manifest.folders:
            return self.replace(rows, **progress)
        revisions_df = materialize(rows).selectExpr(
            *manifest.keys, "struct(*) AS old", "struct(*) AS new"
        )
        return self.revise(revisions_df, **progress)

    def revise(self, revisions_df: DataFrame, **progress) -> "Table":
        """Replace each key's ``old`` row with its ``new`` row by rewriting the affected partitions.

        A null ``old`` is an insert and a null ``new`` is a delete. ``revisions_df`` is read several times, so it
        should be materialized.
        """
        new_df = new_rows(revisions_df)
        manifest = self._accepting(new_df.schema)
        affected_partitions = self.partitions_of(
            new_df.unionByName(old_rows(revisions_df))
        )
        if not affected_partitions:
            return self._publish(manifest, manifest.folders, progress)
        unchanged_df = exclude_keys(
            self.read_partitions(affected_partitions),
            revisions_df.select(*manifest.keys),
        )
        rows = unchanged_df.withColumns(_partition_columns(manifest)).unionByName(
            self._gathered(manifest, new_df)
        )
        return self._swap(manifest, affected_partitions, rows, progress)

    def unused_folders(self) -> list[str]:
        """List the data folders the manifest does not reference. They are safe to delete while no job is running."""
        manifest = self._pointer()
        listings = (
            self._files.matching(f"{self.path}/data", "*/" * depth + "write_id=*")
            for depth in range(5)
        )
        return sorted(
            map(self._location, set().union(*listings) - set(manifest.folders))
        )

    def _pointer(self) -> TableManifest:
        if self._held:
            return self._held
        path = f"{self.path}/current.json"
        return (
            TableManifest(**self._files.read_json(path))
            if self._files.exists(path)
            else self._unborn
        )

    def _existing(self) -> TableManifest:
        manifest = self._pointer()
        if manifest.schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return manifest

    def _accepting(self, schema: StructType) -> TableManifest:
        """Return the base manifest for a write. A new table adopts ``schema``; an existing table validates it."""
        manifest = self._pointer()
        if manifest.schema is None:
            return replace(manifest, schema=schema.jsonValue())
        validate_schema(self.path, StructType.fromJson(manifest.schema), schema)
        return manifest

    def _swap(
        self,
        manifest: TableManifest,
        partitions: Collection[str],
        rows: DataFrame,
        progress: dict,
    ) -> "Table":
        retained_folders = [
            folder
            for folder in manifest.folders
            if _get_partition_path(folder) not in partitions
        ]
        return self._publish(
            manifest, retained_folders + self._write(manifest, rows), progress
        )

    def _publish(
        self, manifest: TableManifest, folders: list[str], progress: dict
    ) -> "Table":
        if self._is_due_for_ranges(manifest, folders):
            rows = self._scan(manifest, folders)
            range_partitioning = {
                "key_range": f"pmod({manifest.keys[0]} DIV {IDS_PER_RANGE}, {KEY_RANGES})"
            }
            manifest = replace(
                manifest, partition_by=manifest.partition_by | range_partitioning
            )
            folders = self._write(manifest, self._gathered(manifest, rows))
        new_manifest = replace(
            manifest, folders=folders, progress=manifest.progress | progress
        )
        self._files.publish_json(f"{self.path}/current.json", asdict(new_manifest))
        return self

    def _is_due_for_ranges(self, manifest: TableManifest, folders: list[str]) -> bool:
        sizes = (self._files.size_of(self._location(folder)) for folder in folders)
        return (
            manifest.ranged
            and "key_range" not in manifest.partition_by
            and sum(sizes) > DIVIDE_ABOVE_BYTES
        )

    def _location(self, folder: str) -> str:
        """Resolve a folder to its full path. Attached folders are stored fully qualified, and the rest are relative."""
        return folder if ":/" in folder else f"{self.path}/data/{folder}"

    def _gathered(self, manifest: TableManifest, rows: DataFrame) -> DataFrame:
        rows = rows.withColumns(_partition_columns(manifest))
        return (
            rows.hint("rebalance", *manifest.partition_by)
            if manifest.partition_by and not self._clustered
            else rows
        )

    def _write(self, manifest: TableManifest, rows: DataFrame) -> list[str]:
        """Write new data folders, which are not visible to readers until the manifest references them."""
        write_id = uuid4().hex[:16]
        data_dir = f"{self.path}/data"
        if not manifest.partition_by:
            rows.write.options(**COMPACT_PARQUET).parquet(
                f"{data_dir}/write_id={write_id}"
            )
            return [f"write_id={write_id}"]
        writer = rows.withColumn("write_id", lit(write_id)).write.options(
            **COMPACT_PARQUET
        )
        writer.parquet(data_dir, "append", [*manifest.partition_by, "write_id"])
        return self._files.matching(
            data_dir, "*/" * len(manifest.partition_by) + f"write_id={write_id}"
        )

    def _scan(self, manifest: TableManifest, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        paths = map(self._location, folders)
        if folders and not manifest.partition_by:
            return self.spark.read.schema(schema).parquet(*paths)
        empty_df = create_empty_df(self.spark, schema).withColumns(
            _partition_columns(manifest)
        )
        reader = self.spark.read.schema(empty_df.schema).option(
            "basePath", f"{self.path}/data"
        )
        return reader.parquet(*paths).drop("write_id") if folders else empty_df


def _get_partition_path(folder: str) -> str:
    return "" if ":/" in folder else folder.rpartition("/")[0]


def _partition_columns(manifest: TableManifest) -> dict[str, Column]:
    return {
        name: expr(expression) for name, expression in manifest.partition_by.items()
    }


def _select_schema_columns(manifest: TableManifest, rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        *(f"`{column['name']}`" for column in manifest.schema["fields"])
    )
