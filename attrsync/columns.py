"""Column names and sentinel values shared across the library.

There are two keys: ``username`` is the join key for accounts, reviews and bonuses, while the wallet identifies the
customer in the state table, the audit log and the CRM.
"""

USERNAME = "username"
WALLET = "wallet_username"

BONUSES_NOT_ALLOWED = "bonuses_not_allowed"
LIMIT_REACHED = "has_reached_any_limit"
UNCLAIMED_BONUS_COUNT = "number_of_unclaimed_active_bonuses"
GROUP_TYPE = "group_type"

# The synced attributes, in the order in which the CRM receives them.
ATTRIBUTES = (BONUSES_NOT_ALLOWED, LIMIT_REACHED, UNCLAIMED_BONUS_COUNT, GROUP_TYPE)
CUSTOMER_COLUMNS = (WALLET, *ATTRIBUTES)

# The key uses the raw start time string, so the same timestamp in two formats counts as two bonus grants.
GRANT_KEY = (USERNAME, "tag_name", "insert_date")

REVIEWED_AT = "dwh_insert_timestamp"
UPDATE_TIME = "update_time"
SYNCED_AS_OF = "synced_as_of"

# Sentinel value for customers with no review group.
NO_GROUP = "-"

# A full refresh tags each row with its source and includes the tag in the payload.
STATUS = "status"
FROM_DATABASE = "database"

# Flags a row that was sent but that the CRM may or may not have applied.
IN_DOUBT = "in_doubt"

# Metadata columns added by the sync tables. These names are reserved and cannot be used for attributes.
STORE_COLUMNS = (SYNCED_AS_OF, UPDATE_TIME, IN_DOUBT, "reason", "conflicting")
