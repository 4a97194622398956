"""End-to-end sync runs against a mock CRM endpoint, using copies of the state and audit log."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrsync.columns import (
    ATTRIBUTES,
    CUSTOMER_COLUMNS,
    SYNCED_AS_OF,
    UPDATE_TIME,
    WALLET,
)
from attrsync.crm.archive import (
    explode_attributes,
    customer_entries,
    extract_customer_json,
    parse_bodies,
)
from attrsync.crm.endpoints import StandInEndpoint, cycle_status_codes
from attrsync.crm.protocol import CUSTOMER_ID, RequestFormat
from attrsync.crm.receipts import explode_customers
from attrsync.crm.sending import Connection
from attrsync.functions.times import DAY, HOUR, collect_distinct_timestamps, instant
from attrsync.functions.values import first_matching_label
from attrsync.jobs.loading.queries import RECENT_REVIEWS_PER_WALLET
from attrsync.jobs.workspace import AS_OF, Data, Workspace
from attrsync.operators.joins import lookup, mark_matching
from attrsync.operators.rowsets import pool, union_with_origin, upsert
from attrsync.plans.changes import get_changed_rows
from attrsync.plans.snapshot import snapshot
from attrsync.sources.schemas import (
    INT,
    LONG,
    TEXT,
    TIME,
    customer_schema,
    build_schema,
)
from attrsync.sources.tables import Table
from attrsync.sync.run import SyncRun, catch_up, run_sync
from attrsync.sync.settings import Mode, SyncSettings
from attrsync.sync.store import run_label

# Account balance, total spend rounded to cents and last order date (UTC) for each shop customer.
SPENDING_PER_CUSTOMER = """
SELECT c_custkey, c_name, c_acctbal, int(c_acctbal < 0) AS has_reached_any_limit, total_spent, last_order_day
FROM IDENTIFIER(:customer)
LEFT JOIN (
    SELECT o_custkey,
           sum(CASE WHEN abs(o_totalprice) < 1e15 THEN CAST(o_totalprice AS DECIMAL(28, 2)) END) AS total_spent,
           date_from_unix_date(int(floor(unix_seconds(max(o_orderdate)) / 86400))) AS last_order_day
    FROM IDENTIFIER(:orders)
    GROUP BY o_custkey
) ON o_custkey = c_custkey
"""


def _flag_synced_rows(
    state: DataFrame, run_time: datetime, flag_column: str = "sent"
) -> DataFrame:
    return state.withColumn(
        flag_column, F.equal_null(SYNCED_AS_OF, instant(run_time))
    ).drop(SYNCED_AS_OF)


def hourly_sync(
    spark: SparkSession,
    data: Data,
    *,
    as_of: datetime = AS_OF,
    mode: str = Mode.CHANGED,
    work_dir: str | None = None,
) -> DataFrame:
    """Run one hourly sync and return the published state, with ``sent`` flagging the rows delivered by this run."""
    settings, store = Workspace(spark, data, work_dir).rehearsal(mode=mode)
    run_sync(spark, settings, as_of)
    return _flag_synced_rows(store.state.read(), as_of)


def hourly_sync_with_reconcile(
    spark: SparkSession,
    data: Data,
    *,
    as_of: datetime = datetime(2024, 4, 11, 2, tzinfo=UTC),
    work_dir: str | None = None,
) -> DataFrame:
    """Run the sync at the reconciliation hour, when the state is first reconciled against the daily feed."""
    return hourly_sync(spark, data, as_of=as_of, work_dir=work_dir)


def hourly_sync_resend_all(
    spark: SparkSession,
    data: Data,
    *,
    as_of: datetime = AS_OF,
    work_dir: str | None = None,
) -> DataFrame:
    """Run a full refresh, sending both changed and unchanged customers with their origin tag."""
    return hourly_sync(
        spark, data, as_of=as_of, mode=Mode.RESEND_ALL, work_dir=work_dir
    )


def sync_run(
    spark: SparkSession,
    data: Data,
    *,
    as_of: datetime = AS_OF,
    work_dir: str | None = None,
) -> DataFrame:
    """Run one hourly sync and return its summary: excluded, sent and acknowledged row counts, and request count."""
    settings, _ = Workspace(spark, data, work_dir).rehearsal()
    return run_sync(spark, settings, as_of).summary()


def sync_with_failed_requests(
    spark: SparkSession,
    data: Data,
    *,
    as_of: datetime = AS_OF,
    work_dir: str | None = None,
) -> DataFrame:
    """Run a sync in which three of every five requests fail, and return the state with a ``delivery`` status."""
    flaky_endpoint = StandInEndpoint(cycle_status_codes(200, 500, 202, 204, None))
    settings, store = Workspace(spark, data, work_dir).rehearsal(flaky_endpoint)
    result = run_sync(spark, settings, as_of)
    state = mark_matching(
        _flag_synced_rows(store.state.read(), as_of), result.changes, [WALLET], "tried"
    )
    delivery_status = first_matching_label(
        {"acknowledged": F.col("sent"), "failed": F.col("tried")}, "not_sent"
    )
    return state.select(*CUSTOMER_COLUMNS, delivery_status.alias("delivery"))


def sync_restart(
    spark: SparkSession,
    data: Data,
    *,
    as_of: datetime = AS_OF,
    work_dir: str | None = None,
) -> DataFrame:
    """Interrupt a run just before it publishes, rerun it twice, and count state and log rows per wallet.

    The first attempt persists its snapshot alongside the state. The reruns read it instead of recomputing it.
    """
    settings, store = Workspace(spark, data, work_dir).rehearsal()
    snapshot_table = Table(spark, f"{settings.store}/snapshot", store.record)
    interrupted_run = SyncRun(spark, settings, as_of)
    interrupted_run.deliver_and_log(
        snapshot_table.replace(interrupted_run.records.at(as_of))
    )
    run_sync(spark, settings, as_of, snapshot_table.read())
    run_sync(spark, settings, as_of, snapshot_table.read())
    state_and_log = union_with_origin(
        "table", state=store.state.read(), log=store.log.read()
    )
    count_exprs = (
        F.count_if(F.col("table") == name).alias(f"{name}_rows")
        for name in ("state", "log")
    )
    return state_and_log.groupBy(WALLET).agg(
        *count_exprs, F.max(UPDATE_TIME).alias("last_update")
    )


def initial_sync(
    spark: SparkSession,
    data: Data,
    *,
    as_of: datetime = AS_OF,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the initial sync and return the new state with the ID of the batch in which the CRM received each wallet."""
    workspace = Workspace(spark, data, work_dir)
    endpoint = StandInEndpoint(cycle_status_codes(202)).keeping_requests(
        spark, f"{workspace.folder}/received"
    )
    settings, store = workspace.rehearsal(endpoint, without=["sync_state", "audit_log"])
    run_sync(spark, settings, as_of)
    received_customers = customer_entries(parse_bodies(endpoint.received(spark)))
    wallet_batches = received_customers.select(
        F.col("customer_id").alias(WALLET), "batch_id"
    ).distinct()
    return lookup(
        store.state.read().select(*CUSTOMER_COLUMNS), wallet_batches, [WALLET]
    )


def hourly_catch_up(
    spark: SparkSession,
    data: Data,
    *,
    first_run: datetime = datetime(2024, 4, 10, 22, tzinfo=UTC),
    runs: int = 6,
    work_dir: str | None = None,
) -> DataFrame:
    """Backfill missed hourly runs sequentially and return the rows sent by each.

    When restarted with the same ``work_dir``, the job resumes from the first incomplete run.
    """
    settings, store = Workspace(spark, data, work_dir).rehearsal(without=["audit_log"])
    catch_up(spark, settings, (first_run + HOUR * offset for offset in range(runs)))
    return store.log.read().select(UPDATE_TIME, *CUSTOMER_COLUMNS)


def sync_new_attribute(
    spark: SparkSession,
    data: Data,
    *,
    as_of: datetime = AS_OF,
    attributes: tuple[str, ...] = (*ATTRIBUTES, "email_type"),
    work_dir: str | None = None,
) -> DataFrame:
    """Add an attribute to the state schema, with ``changed`` flagging the customers who must be resent."""
    workspace = Workspace(spark, data, work_dir)
    table = workspace.copy_of(
        "sync_state", build_schema(customer_schema(attributes), synced_as_of=TIME)
    )
    current_snapshot = snapshot(workspace.sources(), as_of, attributes=attributes)
    changes = workspace.store(
        "changes", get_changed_rows(current_snapshot, table.read())
    )
    updated_state = table.replace(
        upsert(table.read(), changes.withColumn(SYNCED_AS_OF, instant(as_of)), [WALLET])
    )
    return _flag_synced_rows(updated_state, as_of, "changed")


def sync_after_unanswered_request(
    spark: SparkSession, data: Data, *, work_dir: str | None = None
) -> DataFrame:
    """Sync each feed snapshot to an intermittently unresponsive mock endpoint and report why each row was sent.

    A customer whose request got no response is 'in_doubt' and is resent even if their row matches the state.
    """
    workspace = Workspace(spark, data, work_dir)
    status_codes = (200, None, 429, 202)
    feed = workspace["snapshot_feed"]
    feed_schema = feed.select("as_of", *CUSTOMER_COLUMNS).schema
    sent_table = workspace.table(
        "sent", build_schema(feed_schema, reason=TEXT, batch_id=LONG, status_code=INT)
    )
    for run_index, as_of in enumerate(collect_distinct_timestamps(feed, "as_of")):
        if sent_table.has(run_label(as_of)):
            continue
        offset = run_index % len(status_codes)
        endpoint = StandInEndpoint(
            cycle_status_codes(*status_codes[offset:], *status_codes[:offset])
        )
        settings, store = workspace.rehearsal(
            endpoint, without=["audit_log"], reconcile_hour=None
        )
        store.take_over()
        previous_state = store.state.read()
        result = SyncRun(spark, settings, as_of).execute(
            feed.filter(F.col("as_of") == instant(as_of))
        )
        changes = mark_matching(
            result.changes,
            previous_state,
            CUSTOMER_COLUMNS,
            "unchanged",
            nulls_match=True,
        )
        labeled_changes = changes.withColumns(
            {
                "as_of": instant(as_of),
                "reason": first_matching_label(
                    {"in_doubt": F.col("unchanged")}, "changed"
                ),
            }
        )
        sent_table.append(
            lookup(labeled_changes, explode_customers(result.receipts), [WALLET]),
            run_label(as_of),
        )
    return sent_table.read()


def sync_to_named_tables(
    spark: SparkSession,
    data: Data,
    *,
    as_of: datetime = AS_OF,
    runs: int = 2,
    state_name: str | None = None,
    changes_name: str | None = None,
    log_name: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Run hourly syncs with the state, changes and log registered in the catalog, and read them back with Spark SQL.

    Any omitted table name is generated in the ``default`` database.
    """
    overrides = {"state": state_name, "changes": changes_name, "log": log_name}
    prefix = f"default.sync_{uuid.uuid4().hex}"
    table_names = {role: name or f"{prefix}_{role}" for role, name in overrides.items()}
    settings, _ = Workspace(spark, data, work_dir).rehearsal(names=table_names)
    catch_up(spark, settings, (as_of + HOUR * offset for offset in range(runs)))
    dfs_by_role = {
        role: spark.sql(f"SELECT * FROM {name}") for role, name in table_names.items()
    }
    return union_with_origin("table_role", **dfs_by_role).select(
        "table_role", *CUSTOMER_COLUMNS, UPDATE_TIME
    )


def sql_driven_sync(
    spark: SparkSession,
    data: Data,
    *,
    as_of: datetime = AS_OF,
    work_dir: str | None = None,
) -> DataFrame:
    """Sync the result of a SQL query on two consecutive days and parse the requests the CRM received in each run."""
    workspace = Workspace(spark, data, work_dir)
    request_dfs = []
    options = {
        "statement": RECENT_REVIEWS_PER_WALLET,
        "request_format": RequestFormat({"recent_reviews": "RECENT_REVIEWS"}),
    }
    for run_time in (as_of - DAY, as_of):
        endpoint = StandInEndpoint().keeping_requests(
            spark, f"{workspace.folder}/received/{run_label(run_time)}"
        )
        settings, store = workspace.rehearsal(
            endpoint, without=["sync_state", "audit_log", "daily_feed"], **options
        )
        catch_up(spark, settings, [run_time])
        request_dfs.append(
            endpoint.received(spark).withColumn(UPDATE_TIME, instant(run_time))
        )
    attributes = explode_attributes(parse_bodies(pool(request_dfs)))
    field_names = F.sort_array(F.collect_set(F.struct("attribute_pos", "field_name")))[
        "field_name"
    ]
    value_exprs = (
        F.max(F.when(F.col("attribute_pos") == position, F.col("value_text")))
        .cast(field.dataType)
        .alias(field.name)
        for position, field in enumerate(store.record[1:])
    )
    by_customer = attributes.groupBy(
        UPDATE_TIME, F.col("customer_id").alias(WALLET), "batch_id"
    )
    return by_customer.agg(F.array_join(field_names, ",").alias("fields"), *value_exprs)


def sync_any_value_types(
    spark: SparkSession,
    data: Data,
    *,
    as_of: datetime = AS_OF,
    work_dir: str | None = None,
) -> DataFrame:
    """Sync decimal, float and date values with a numeric key, and return the JSON the CRM received per customer."""
    workspace = Workspace(spark, data, work_dir)
    key = "c_custkey"
    endpoint = StandInEndpoint().keeping_requests(spark, f"{workspace.folder}/received")
    tables = {role: workspace[role] for role in ("customer", "orders")}
    connection = Connection.to_stand_in(endpoint)
    run_sync(
        spark,
        SyncSettings(
            tables,
            workspace.folder,
            connection,
            statement=SPENDING_PER_CUSTOMER,
            key=key,
        ),
        as_of,
    )
    entries = (
        endpoint.received(spark)
        .select("batch_id", F.explode(extract_customer_json("body")).alias("entry"))
        .distinct()
    )
    return entries.select(
        F.get_json_object("entry", f"$.{CUSTOMER_ID}").cast("long").alias(key),
        "batch_id",
        "entry",
    )
