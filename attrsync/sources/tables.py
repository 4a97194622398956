"""Versioned Parquet tables with atomic writes.

Spark's ``overwrite`` mode clears a directory before writing, so a job can neither overwrite a table it reads nor
fail safely. Here each write goes to a new version directory and is committed by Spark's success marker. A table
consists of its latest full replacement plus all subsequent writes. Files are never deleted or moved, and only one
writer at a time is supported.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from attrsync.operators.rowsets import pool, upsert
from attrsync.sources.files import SUCCESS_MARKER, HadoopFileSystem
from attrsync.sources.inputs import (
    Location,
    empty_dataframe,
    parquet_paths,
    read_with_schema,
)
from attrsync.sources.schemas import FLAG, LONG, build_schema

_LABEL_PATTERN = r"[A-Za-z0-9-]*"
_VERSION_NAME_PATTERN = re.compile(
    rf"v(\d+)_(link|replace|append|merge)_({_LABEL_PATTERN})_[0-9a-f]+"
)
_GLOB_CHARACTER_PATTERN = re.compile(r"[*?\[\]{}\\]")
_MANIFEST = "_manifest.json"

# A merge compacts the table once it has more live versions than this.
_MOST_MERGES = 24


class Version(NamedTuple):
    """A committed write. ``label`` is a tag supplied by the writer, such as a run ID."""

    number: int
    kind: str
    label: str
    folder: str


class Table:
    """A versioned Parquet table stored under ``path``.

    Columns are matched to ``schema`` by name on both write and read: extra columns are dropped and missing ones
    are null, so data written with an older schema stays readable. If ``name`` is set, the table is also registered
    as a catalog view, which is updated atomically after each write and exposes only current, committed rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        name: str | None = None,
    ) -> None:
        if _GLOB_CHARACTER_PATTERN.search(path):
            raise ValueError(
                f"Spark would read this path as a pattern and not find the table again: {path}"
            )
        if name and not re.fullmatch(r"\w+(\.\w+)*", name, re.ASCII):
            raise ValueError(f"not a table name: {name!r}")
        self.spark = spark
        self.path = path
        self.schema = build_schema(**{field.name: field.dataType for field in schema})
        self.name = name
        self._files = HadoopFileSystem(spark, path)

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        committed = []
        for marker_path in self._files.glob(f"{self.path}/v*/{SUCCESS_MARKER}"):
            version_dir = marker_path.rpartition("/")[0]
            if match := _VERSION_NAME_PATTERN.fullmatch(version_dir.rpartition("/")[2]):
                committed.append(
                    Version(int(match[1]), match[2], match[3], version_dir)
                )
        return sorted(committed)

    def live_versions(self, as_of_version: int | None = None) -> list[Version]:
        """Return the versions that make up the current table, or the table at ``as_of_version`` if given."""
        versions = [
            version
            for version in self.versions()
            if as_of_version is None or version.number <= as_of_version
        ]
        if as_of_version and not any(
            version.number == as_of_version for version in versions
        ):
            raise LookupError(
                f"{self.path} has no version {as_of_version}; it may have expired"
            )
        replacement_indices = [
            index
            for index, version in enumerate(versions)
            if version.kind in ("link", "replace")
        ]
        return versions[max(replacement_indices, default=0) :]

    def superseded_folders(self) -> list[str]:
        """Return the directories used only by superseded versions, which a retention policy may expire."""
        live_versions = set(self.live_versions())
        superseded_dirs = []
        for version in self.versions():
            if version not in live_versions:
                superseded_dirs += [
                    version.folder,
                    *(
                        root
                        for root, files in self._manifest(version).items()
                        if files is None
                    ),
                ]
        return superseded_dirs

    def last_label(self) -> str | None:
        """Return the label of the latest version, or None if there are no versions."""
        return next((version.label for version in reversed(self.versions())), None)

    def has(self, label: str) -> bool:
        """Return whether a version with this label has been committed."""
        return any(version.label == label for version in self.versions())

    def is_blank(self) -> bool:
        """Return whether the table was never written or its last write cleared it, without triggering a Spark job."""
        return all(
            version.kind == "link" and not self._manifest(version)
            for version in self.live_versions()
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table at ``version``, defaulting to the latest. Later writes do not affect the result.

        Returns an empty DataFrame if the table was never written.
        """
        return self._read(self.live_versions(version))

    def read_labelled(self, *labels: str) -> DataFrame:
        """Read the rows appended with any of ``labels``."""
        label_set = set(labels)
        return self._read(
            [
                version
                for version in self.versions()
                if version.kind == "append" and version.label in label_set
            ]
        )

    def replace(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with ``rows``, which may be derived from it, and return the rows as stored."""
        return self._write(rows.to(self.schema), "replace", label)

    def append(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Append ``rows`` without modifying existing files, and return the appended rows as stored."""
        return self._write(rows.to(self.schema), "append", label)

    def clear(self, label: str = "") -> None:
        """Truncate the table without triggering a Spark job."""
        self._link({}, label)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Rewrite the table with ``transform`` for maintenance, reusing the last label so it survives expiry."""
        return self.replace(transform(self.read()), self.last_label() or "")

    def adopt(self, location: Location) -> Table:
        """Initialize the table from the data at ``location``. Does nothing if the table already exists.

        For Parquet paths, an unnamed table is a shallow clone that references the current source files until it is
        first replaced. The source is never modified, and files added to it later are not included.
        """
        if self.versions():
            return self
        paths = parquet_paths(location)
        if paths is None or self.name:
            self.replace(read_with_schema(self.spark, location, self.schema))
        else:
            reader = self.spark.read.schema(self.schema)
            self._link(
                {
                    HadoopFileSystem(self.spark, path)
                    .qualified(path): reader.parquet(path)
                    .inputFiles()
                    for path in paths
                }
            )
        return self

    def replace_with_files(self, staging_dir: str) -> None:
        """Replace the table's contents with the fully written Parquet files in ``staging_dir``, without moving them."""
        self._link({self._files.qualified(staging_dir): None})

    def publish_name(self) -> None:
        """Create or replace the catalog view over the live versions, if the table has a name."""
        if not self.name:
            return
        live_versions = self.live_versions()
        has_base_files = live_versions and live_versions[0].kind == "replace"
        if (
            not has_base_files
            or self.spark.read.parquet(live_versions[0].folder).columns
            != self.schema.names
        ):
            # The view infers its columns from the files, so they must have the current schema.
            self.rewrite(lambda rows: rows)
        else:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.name} AS {self._statement(live_versions)}"
            )

    def _statement(self, versions: Sequence[Version]) -> str:
        """Build a SQL query that reads ``versions`` directly from their directories."""
        parent_dir = versions[0].folder.rpartition("/")[0].replace("`", "``")
        dir_names = ",".join(version.folder.rpartition("/")[2] for version in versions)
        return f"SELECT * FROM parquet.`{parent_dir}/{{{dir_names}}}`"

    def _next_number(self) -> int:
        return max((version.number for version in self.versions()), default=0) + 1

    def _next_folder(self, kind: str, label: str) -> str:
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a label holds only letters, digits and hyphens: {label!r}"
            )
        # The random suffix prevents a retry from colliding with the partial output of a failed write.
        return f"{self.path}/v{self._next_number():06d}_{kind}_{label}_{uuid.uuid4().hex[:8]}"

    def _write(self, rows: DataFrame, kind: str, label: str) -> DataFrame:
        version_dir = self._next_folder(kind, label)
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(version_dir)
        self.publish_name()
        return self.spark.read.schema(self.schema).parquet(version_dir)

    def _link(
        self, manifest: Mapping[str, Sequence[str] | None], label: str = ""
    ) -> None:
        """Commit a manifest-only version. Each root maps to a file list, or None (all files) if the table owns it."""
        version_dir = self._next_folder("link", label)
        self._files.create(f"{version_dir}/{_MANIFEST}", json.dumps(manifest))
        self._files.create(f"{version_dir}/{SUCCESS_MARKER}")
        self.publish_name()

    def _manifest(self, version: Version) -> dict[str, list[str] | None]:
        return (
            json.loads(self._files.read_text(f"{version.folder}/{_MANIFEST}"))
            if version.kind == "link"
            else {}
        )

    def _read(self, versions: Sequence[Version]) -> DataFrame:
        data_dirs = [version.folder for version in versions if version.kind != "link"]
        dfs = (
            [self.spark.read.schema(self.schema).parquet(*data_dirs)]
            if data_dirs
            else []
        )
        for root, files in (
            entry for version in versions for entry in self._manifest(version).items()
        ):
            paths = (
                [root]
                if files is None
                else [
                    _GLOB_CHARACTER_PATTERN.sub(r"\\\g<0>", unquote(file))
                    for file in files
                ]
            )
            # Partition discovery requires a base path, which must be a directory.
            read_options = (
                {"basePath": root}
                if HadoopFileSystem(self.spark, root).is_folder(root)
                else {}
            )
            dfs.append(
                self.spark.read.schema(self.schema)
                .options(**read_options)
                .parquet(*paths)
                .to(self.schema)
            )
        return pool(dfs) if dfs else empty_dataframe(self.spark, self.schema)


class MergedTable(Table):
    """A merge-on-read table that supports upserts by ``key``, writing only the affected rows.

    Reads resolve each key to its rows in the latest merge that contains it. A merge periodically compacts the whole
    table to limit read amplification.
    """

    _CURRENT_ROWS = """
        SELECT {columns} FROM {base} AS old
        LEFT ANTI JOIN (SELECT DISTINCT {key} FROM {merges}) AS merged ON old.{key} <=> merged.{key}
        UNION ALL
        SELECT {columns} FROM (SELECT *, rank() OVER (PARTITION BY {key} ORDER BY _merge DESC) AS _age FROM {merges})
        WHERE _age = 1 AND _removed IS NULL
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        name: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema, name)
        self.key = key
        self._merge_schema = build_schema(self.schema, _merge=LONG, _removed=FLAG)

    def merge(
        self, rows: DataFrame, label: str = "", removed: DataFrame | None = None
    ) -> None:
        """Upsert ``rows``, replacing all stored rows for their keys, and delete keys found only in ``removed``."""
        changes = pool(
            [
                rows,
                *(
                    []
                    if removed is None
                    else [removed.select(self.key, F.lit(True).alias("_removed"))]
                ),
            ]
        )
        changes = changes.withColumn("_merge", F.lit(self._next_number())).to(
            self._merge_schema
        )
        if 0 < len(self.live_versions()) <= _MOST_MERGES:
            self._write(changes, "merge", label)
        else:
            self.replace(
                upsert(self.read(), changes, [self.key]).filter(F.isnull("_removed")),
                label,
            )

    def _current_rows(self, base_sql: str, merges_sql: str) -> str:
        *columns, key = (
            "`" + name.replace("`", "``") + "`"
            for name in (*self.schema.names, self.key)
        )
        return self._CURRENT_ROWS.format(
            columns=", ".join(columns), key=key, base=base_sql, merges=merges_sql
        )

    def _statement(self, versions: Sequence[Version]) -> str:
        base_version, *merge_versions = versions
        if not merge_versions:
            return super()._statement([base_version])
        return self._current_rows(
            f"({super()._statement([base_version])})",
            f"({super()._statement(merge_versions)})",
        )

    def _read(self, versions: Sequence[Version]) -> DataFrame:
        base_df = super()._read(
            [version for version in versions if version.kind != "merge"]
        )
        if merge_dirs := [
            version.folder for version in versions if version.kind == "merge"
        ]:
            merges_df = self.spark.read.schema(self._merge_schema).parquet(*merge_dirs)
            return self.spark.sql(
                self._current_rows("{base}", "{merges}"), base=base_df, merges=merges_df
            )
        return base_df


def replace_tables_by_partition(
    rows: DataFrame,
    partition_col: Column | str,
    root: str,
    partition_values: Mapping[str, object],
) -> list[Table]:
    """Overwrite one table per value of ``partition_col`` in a single pass over ``rows``.

    ``partition_values`` maps each table name under ``root`` to its partition value. Tables with no matching rows
    are truncated, and unlisted tables are left unchanged. Each table references its partition directory in place,
    because moving files on an object store requires copying them.
    """
    spark = rows.sparkSession
    output_dir = f"{root}/split-{uuid.uuid4().hex}"
    partition_index = F.array_position(
        F.lit(list(partition_values.values())),
        F.col(partition_col) if isinstance(partition_col, str) else partition_col,
    )
    rows.withColumn("part", partition_index).write.partitionBy("part").parquet(
        output_dir
    )
    fs = HadoopFileSystem(spark, root)
    tables = [Table(spark, f"{root}/{name}", rows.schema) for name in partition_values]
    for index, table in enumerate(tables, start=1):
        if fs.exists(f"{output_dir}/part={index}"):
            table.replace_with_files(f"{output_dir}/part={index}")
        else:
            table.clear()
    return tables
