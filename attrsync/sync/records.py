"""Load the records to sync to the CRM, from either the built-in snapshot or a user-supplied SQL statement."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from attrsync.columns import STATUS, STORE_COLUMNS
from attrsync.crm.protocol import RequestFormat
from attrsync.plans.snapshot import Sources, snapshot
from attrsync.sources.inputs import Inputs, read_as_stored
from attrsync.sources.schemas import customer_schema, build_schema, override_types
from attrsync.sources.statements import run_statement, find_referenced_tables
from attrsync.sync.settings import Mode, SyncSettings


class RecordSource:
    """The source of records for a sync. ``roles`` names its input tables."""

    def __init__(self, spark: SparkSession, settings: SyncSettings) -> None:
        self._settings = settings
        column_types = {
            column: DataType.fromDDL(ddl_type)
            for column, ddl_type in settings.column_types.items()
        }
        self.inputs = Inputs(spark, settings.tables, column_types)
        self.roles = (
            find_referenced_tables(settings.statement, settings.tables)
            if settings.statement
            else Sources._fields
        )

    def open(self, role: str) -> DataFrame:
        """Read the input table for ``role``. Raises if it is unreadable or lacks a column required by the snapshot."""
        if self._settings.statement:
            return read_as_stored(self.inputs.spark, self.inputs.locations[role])
        self.inputs.check(role)
        return self.inputs[role]

    def sources(self) -> Sources:
        """Validate and return the source tables of the built-in snapshot."""
        self.inputs.check(*Sources._fields)
        return Sources.read(self.inputs)

    def at(self, run_time: datetime) -> DataFrame:
        """Return the key and attributes of every customer as of ``run_time``."""
        settings = self._settings
        if not settings.statement:
            return snapshot(
                self.sources(), run_time, settings.eligibility, settings.attributes
            )
        tables = {role: settings.tables[role] for role in self.roles}
        return run_statement(self.inputs.spark, settings.statement, tables, run_time)

    def schema(self) -> StructType:
        """Return the record schema with the key column first. A SQL statement is only analysed, not executed."""
        settings = self._settings
        if not settings.statement:
            return override_types(
                customer_schema(settings.attributes), self.inputs.column_types
            )
        statement_schema = self.at(datetime.now(UTC)).schema
        if settings.key not in statement_schema.names:
            raise ValueError(f"the statement returns no key column {settings.key!r}")
        reserved_names = (
            (*STORE_COLUMNS, STATUS)
            if settings.mode == Mode.RESEND_ALL
            else STORE_COLUMNS
        )
        if conflicting_names := [
            name for name in statement_schema.names if name.lower() in reserved_names
        ]:
            raise ValueError(
                f"the store needs these column names itself: {', '.join(conflicting_names)}; map others to their fields"
            )
        return build_schema(
            **{
                name: statement_schema[name].dataType
                for name in (settings.key, *statement_schema.names)
            }
        )

    def request_format(self, columns: list[str]) -> RequestFormat:
        """Return the configured request format. For a SQL statement, fields follow its column order."""
        configured_format = self._settings.request_format
        if not self._settings.statement:
            return configured_format
        return replace(
            configured_format,
            field_names={
                column: configured_format.field_names.get(column, column)
                for column in columns
            },
        )
