"""Sync configuration, excluding the run time."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import StrEnum

from attrsync.columns import ATTRIBUTES, WALLET
from attrsync.crm.endpoints import HttpEndpoint
from attrsync.crm.protocol import RequestFormat
from attrsync.crm.sending import Connection
from attrsync.plans.eligibility import Eligibility
from attrsync.plans.reconcile import ReconcileHour
from attrsync.sources.inputs import Location
from attrsync.sources.schemas import ATTRIBUTE_TYPES

# Store tables that can be registered under a catalog name.
CONFIGURABLE_TABLES = ("state", "changes", "log", "receipts", "quarantine")


class Mode(StrEnum):
    """Whether a run sends only changed rows or a full refresh."""

    CHANGED = "changed"
    RESEND_ALL = "resend_all"


class Retry(StrEnum):
    """Retry policy for unacknowledged requests."""

    NEXT_RUN = "next_run"
    UNTIL_ACKNOWLEDGED = "until_acknowledged"
    SPLIT_REJECTED = "split_rejected"


@dataclass(frozen=True)
class SyncSettings:
    """Settings for a sync.

    ``tables`` maps input roles to Parquet paths or catalog names. ``store`` is the sync's storage directory.

    By default the sync derives ``attributes`` from accounts, reviews and bonuses. ``column_types`` can override the
    SQL type of a pass-through column, e.g. ``{"has_reached_any_limit": "int"}``. If ``statement`` is set (see
    ``run_statement``), its result is synced instead: ``key`` is the customer key column, and every other column is
    an attribute that keeps its own type.

    ``names`` assigns catalog names to any of ``CONFIGURABLE_TABLES``. If ``guard`` is enabled, a run is refused when
    a source is unreadable or empty, or when it would clear an attribute for all customers. ``baseline`` is an
    optional path to a learned run baseline; if set, a run that clears far more values than usual is also refused.
    """

    tables: Mapping[str, Location]
    store: str
    connection: Connection
    mode: Mode = Mode.CHANGED
    retry: Retry = Retry.NEXT_RUN
    attributes: tuple[str, ...] = ATTRIBUTES
    column_types: Mapping[str, str] = field(default_factory=dict)
    statement: str | None = None
    key: str = WALLET
    names: Mapping[str, str] = field(default_factory=dict)
    eligibility: Eligibility = Eligibility()
    request_format: RequestFormat = field(default_factory=RequestFormat)
    reconcile_hour: ReconcileHour | None = ReconcileHour()
    guard: bool = False
    baseline: str | None = None

    def __post_init__(self) -> None:
        checks = [
            (self.mode, Mode),
            (self.retry, Retry),
            *((table, CONFIGURABLE_TABLES) for table in self.names),
        ]
        for value, choices in checks:
            if value not in list(choices):
                raise ValueError(f"{value!r} is none of {', '.join(choices)}")
        if unknown := [name for name in self.attributes if name not in ATTRIBUTE_TYPES]:
            raise ValueError(
                f"unknown attributes: {', '.join(unknown)}; others need a statement"
            )
        if self.key != WALLET and not self.statement:
            raise ValueError(f"another key than {WALLET} needs a statement")
        if self.baseline and self.statement:
            raise ValueError(
                "a baseline describes the built-in attributes, not those of a statement"
            )

    @classmethod
    def from_toml(cls, text: str, environment: Mapping[str, str]) -> SyncSettings:
        """Parse TOML settings (see the README). The API key is read from the configured environment variable."""
        config = tomllib.loads(text)
        crm = config.pop("crm")
        api_key_variable = crm.pop("api_key_variable")
        if api_key_variable not in environment:
            raise ValueError(
                f"the environment variable {api_key_variable} must hold the API key"
            )
        config["connection"] = Connection(
            HttpEndpoint(crm.pop("url")), environment[api_key_variable], **crm
        )
        sections = {
            "eligibility": Eligibility,
            "request_format": RequestFormat,
            "reconcile_hour": ReconcileHour,
        }
        for name, section_cls in sections.items():
            if name in config:
                config[name] = (
                    None
                    if config[name] is False
                    else section_cls(**_lists_to_tuples(config[name]))
                )
        return cls(**_lists_to_tuples(config))


def _lists_to_tuples(config: Mapping[str, object]) -> dict[str, object]:
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in config.items()
    }
