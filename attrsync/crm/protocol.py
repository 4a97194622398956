"""Request format, status codes and limits of the CRM's attribute API.

Example request body::

    {"CustomerNewAttributesValuesList": [
        {"CustomerID": "W1", "Attributes": [{"RealFieldName": "UR_PLAYERS", "Value": "-"}]}],
     "CallbackURL": "https://example.invalid/callback"}
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from attrsync.columns import (
    LIMIT_REACHED,
    BONUSES_NOT_ALLOWED,
    GROUP_TYPE,
    UNCLAIMED_BONUS_COUNT,
)

# JSON keys of the request body.
CUSTOMER_LIST = "CustomerNewAttributesValuesList"
CUSTOMER_ID = "CustomerID"
ATTRIBUTE_LIST = "Attributes"
FIELD_NAME = "RealFieldName"
VALUE = "Value"
CALLBACK_URL = "CallbackURL"

# Maps each attribute column to its CRM field name.
FIELD_NAMES = {
    BONUSES_NOT_ALLOWED: "DO_NOT_ALLOW_BONUS",
    LIMIT_REACHED: "HAS_REACHED_ANY_LIMIT",
    UNCLAIMED_BONUS_COUNT: "NUMBER_OF_UNCLAIMED_ACTIVE_BONUSES",
    GROUP_TYPE: "UR_PLAYERS",
}

# HTTP status codes: applied, queued for asynchronous processing, and rejected as invalid.
SUCCESS = 200
ACCEPTED = 202
REJECTED = 400
ACK_STATUS_CODES = (SUCCESS, ACCEPTED)

# The CRM's batch size and rate limits.
CUSTOMERS_PER_REQUEST = 1000
DEFAULT_PAUSE_SECONDS = 2.0


@dataclass(frozen=True)
class RequestFormat:
    """Settings for building request bodies. Columns missing from ``field_names`` are sent under their own name."""

    field_names: Mapping[str, str] = field(default_factory=FIELD_NAMES.copy)
    limit: int = CUSTOMERS_PER_REQUEST
    callback_url: str = "https://example.invalid/callback"

    def fields_for(self, columns: Iterable[str]) -> dict[str, str]:
        """Map columns to CRM field names in payload order: mapped columns in ``field_names`` order, then the rest."""
        columns = list(columns)
        mapped = {
            column: name
            for column, name in self.field_names.items()
            if column in columns
        }
        return mapped | {column: column for column in columns if column not in mapped}


def build_request_headers(api_key: str) -> dict[str, str]:
    """Return the HTTP headers sent with every request."""
    return {
        "Content-Type": "application/json",
        "Accept": "application/json",
        "X-API-KEY": api_key,
    }
