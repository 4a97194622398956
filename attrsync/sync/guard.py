"""Source data quality checks that abort a run before it sends or stores anything."""

from __future__ import annotations

from datetime import datetime
from enum import StrEnum

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from attrsync.columns import (
    BONUSES_NOT_ALLOWED,
    GROUP_TYPE,
    NO_GROUP,
    UNCLAIMED_BONUS_COUNT,
    UPDATE_TIME,
)
from attrsync.functions.times import instant
from attrsync.functions.values import any_true
from attrsync.models import anomalies
from attrsync.operators.joins import matching
from attrsync.plans.changes import changed_customers
from attrsync.sources.schemas import FLAG, SchemaMismatch
from attrsync.sources.scratch import materialize
from attrsync.sources.tables import Table
from attrsync.sync.records import RecordSource


class RefusalReason(StrEnum):
    """The reason a run was refused."""

    READ_ERROR = "read_error"
    EMPTY = "empty"
    CLEARED = "cleared"
    ABNORMAL = "abnormal"
    OUTDATED = "outdated"


class RunRefused(RuntimeError):
    """Raised when a run is aborted before sending anything because sending would be unsafe.

    ``culprit`` names the offending table or attribute. ``affected_customers`` is the number of customers whose value
    would be cleared.
    """

    def __init__(
        self,
        message: str,
        cause: RefusalReason,
        culprit: str | None = None,
        affected_customers: int | None = None,
    ):
        super().__init__(message)
        self.cause = cause
        self.culprit = culprit
        self.affected_customers = affected_customers


def require_non_empty_sources(record_source: RecordSource) -> None:
    """Raise ``RunRefused`` if any source is unreadable or empty. Read errors take precedence."""
    empty_roles = []
    for role in record_source.roles:
        try:
            if record_source.open(role).isEmpty():
                empty_roles.append(role)
        except (SchemaMismatch, PySparkException, Py4JJavaError) as error:
            raise RunRefused(
                f"{role} cannot be read", RefusalReason.READ_ERROR, role
            ) from error
    if empty_roles:
        raise RunRefused(
            f"{empty_roles[0]} is empty", RefusalReason.EMPTY, empty_roles[0]
        )


def require_nothing_cleared(
    current: DataFrame, state: DataFrame, key: str
) -> DataFrame:
    """Raise ``RunRefused`` if an attribute is unset in all current rows but set in the state for any of those customers.

    Returns ``current``, materialized. Which attributes are set is collected as observed metrics in the same pass.
    """
    is_set = {
        field.name: _is_non_default(field)
        for field in current.schema
        if field.name != key
    }
    any_set_metrics = Observation()
    current = materialize(
        current.observe(
            any_set_metrics, *(any_true(is_set[name]).alias(name) for name in is_set)
        )
    )
    for attribute in (name for name in is_set if not any_set_metrics.get[name]):
        if affected_count := matching(
            state.filter(is_set[attribute]).select(key).distinct(), current, [key]
        ).count():
            raise RunRefused(
                f"{attribute} would be cleared for all {affected_count} who have it",
                RefusalReason.CLEARED,
                attribute,
                affected_count,
            )
    return current


def _is_non_default(field: StructField) -> Column:
    """Return a predicate for whether an attribute differs from the default used for missing data."""
    value = F.col(field.name)
    built_in_predicates = {
        BONUSES_NOT_ALLOWED: value == "TRUE",
        UNCLAIMED_BONUS_COUNT: value > 0,
        GROUP_TYPE: value != NO_GROUP,
    }
    return built_in_predicates.get(
        field.name, value if field.dataType == FLAG else F.isnotnull(value)
    )


def require_changes_within_baseline(
    changes: DataFrame, state: DataFrame, baseline_folder: str, run_time: datetime
) -> None:
    """Raise ``RunRefused`` if far more values would be cleared than the learned baseline expects at this hour."""
    baseline = Table(changes.sparkSession, baseline_folder, anomalies.BASELINE_SCHEMA)
    if not baseline.versions():
        raise RunRefused(
            f"there is no baseline in {baseline.path}",
            RefusalReason.READ_ERROR,
            "baseline",
        )
    change_pairs = changed_customers(changes, state).withColumn(
        UPDATE_TIME, instant(run_time)
    )
    run_score = anomalies.score_runs(
        anomalies.compute_change_measures(change_pairs), baseline.read()
    ).first()
    if run_score and run_score.verdict == anomalies.BROKEN_SOURCE:
        raise RunRefused(
            f"a source looks broken; far above the usual: {run_score.abnormal_measures}",
            RefusalReason.ABNORMAL,
        )
