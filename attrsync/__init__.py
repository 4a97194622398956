"""Keep customer attributes in sync between analytical tables and a CRM, on Spark."""

import sys

from pyspark import cloudpickle

from attrsync.crm.delivery import DeliveryFailed
from attrsync.crm.endpoints import HttpEndpoint, StandInEndpoint
from attrsync.crm.protocol import RequestFormat
from attrsync.crm.sending import Connection
from attrsync.plans.eligibility import Eligibility
from attrsync.plans.reconcile import ReconcileHour
from attrsync.session import get_session
from attrsync.sync.guard import RunRefused
from attrsync.sync.run import RunResult, SyncRun, catch_up, resend, run_sync
from attrsync.sync.settings import Mode, Retry, SyncSettings
from attrsync.sync.store import SyncStore

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "Connection",
    "DeliveryFailed",
    "Eligibility",
    "HttpEndpoint",
    "Mode",
    "ReconcileHour",
    "RequestFormat",
    "Retry",
    "RunRefused",
    "RunResult",
    "StandInEndpoint",
    "SyncRun",
    "SyncSettings",
    "SyncStore",
    "catch_up",
    "get_session",
    "resend",
    "run_sync",
]
