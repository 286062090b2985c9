"""Validation, reconciliation and compliance reporting for transaction ledgers, on Spark."""

from tallyward.jobs.compliance import ComplianceRun, RunHalted, run_compliance
from tallyward.jobs.inputs import RunInputs
from tallyward.session import build_session
from tallyward.settings import Settings
from tallyward.sources.warehouse import Warehouse

__all__ = [
    "ComplianceRun",
    "RunHalted",
    "RunInputs",
    "Settings",
    "Warehouse",
    "build_session",
    "run_compliance",
]
