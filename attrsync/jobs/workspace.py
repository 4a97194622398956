"""Common job context: input tables and a working directory."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from attrsync.crm.endpoints import StandInEndpoint
from attrsync.crm.sending import Connection
from attrsync.plans.changes import get_changed_rows
from attrsync.plans.reconcile import ReconcileHour
from attrsync.plans.snapshot import Sources, snapshot
from attrsync.sources.inputs import Inputs, Location, get_input_locations
from attrsync.sources.schemas import SCHEMAS
from attrsync.sources.scratch import new_scratch_path
from attrsync.sources.tables import Table
from attrsync.sync.settings import SyncSettings
from attrsync.sync.store import SyncStore

# Default ``as_of`` timestamp at which jobs evaluate their sources. It is fixed so that the same extract always
# produces the same result.
AS_OF = datetime(2024, 4, 10, 12, tzinfo=UTC)

# Job input: a directory containing each table as ``<role>.parquet``, or a mapping from role to table location.
Data = str | Mapping[str, Location]


class Workspace:
    """Reads tables by role (logical name) and writes to ``work_dir``, which defaults to a new shared directory."""

    def __init__(
        self, spark: SparkSession, data: Data, work_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.inputs = Inputs(
            spark, data if isinstance(data, Mapping) else get_input_locations(data)
        )
        self._work_dir = work_dir

    def __getitem__(self, role: str) -> DataFrame:
        return self.inputs[role]

    @cached_property
    def folder(self) -> str:
        """The root directory for all job output."""
        return self._work_dir or new_scratch_path(self.spark, "job")

    def sources(self) -> Sources:
        """Read the snapshot's four source tables."""
        return Sources.read(self.inputs)

    def snapshot(self, as_of: datetime) -> DataFrame:
        """Build the snapshot using the default eligibility rules."""
        return snapshot(self.sources(), as_of)

    def changes(self, as_of: datetime) -> DataFrame:
        """Return the distinct snapshot rows that are missing from the input state."""
        return get_changed_rows(self.snapshot(as_of), self["sync_state"])

    def table(self, name: str, schema: StructType) -> Table:
        """Return a handle to a table in the job's working directory."""
        return Table(self.spark, f"{self.folder}/{name}", schema)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the job's table ``name`` with ``df`` and return the persisted rows."""
        return self.table(name, df.schema).replace(df)

    def copy_of(self, role: str, schema: StructType | None = None) -> Table:
        """Return a persisted, writable copy of an input table."""
        return self.table(role, schema or SCHEMAS[role]).adopt(
            self.inputs.locations[role]
        )

    def rehearsal(
        self,
        endpoint: StandInEndpoint = StandInEndpoint(),
        without: Collection[str] = (),
        **options,
    ) -> tuple[SyncSettings, SyncStore]:
        """Create the settings and store for a sync against a mock endpoint, excluding the inputs in ``without``.

        Unlike a production sync, it keeps duplicate state rows during reconciliation.
        """
        options = {"reconcile_hour": ReconcileHour(keep_repeats=True)} | options
        tables = {
            role: location
            for role, location in self.inputs.locations.items()
            if role not in without
        }
        settings = SyncSettings(
            tables, self.folder, Connection.to_stand_in(endpoint), **options
        )
        return settings, SyncStore(self.spark, settings)
