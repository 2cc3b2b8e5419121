"""Audit queries over a directory of extracts and stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fiberbooks.audits import coverage, holders, labels, ports, properties
from fiberbooks.rules import DEFAULT_RUN_DATE
from fiberbooks.sources.store import read_table, read_tables
from fiberbooks.sources.tables import (
    ACCOUNT_LOG,
    ACCOUNTS,
    CONTRACTS,
    DEVICE_PORTS,
    DEVICES,
    HISTORY,
    LEDGER,
    PORTS,
    REGISTRATIONS,
    TASK_EXPORTS,
)
from fiberbooks.works.descriptions import build_descriptions


def nap_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each label listed in a work against the inventory and report why any lookup fails."""
    exports, devices = read_tables(spark, data_dir, TASK_EXPORTS, DEVICES)
    return labels.audit_labels(build_descriptions(exports), devices)


def nap_label_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the intended access point for each mistyped label."""
    exports, devices = read_tables(spark, data_dir, TASK_EXPORTS, DEVICES)
    return labels.suggest_labels(build_descriptions(exports), devices)


def work_property_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the attributes of each finished work and report why any are missing or ambiguous."""
    return properties.audit_properties(read_table(spark, data_dir, TASK_EXPORTS))


def port_holder_reconciliation(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find leased ports missing from occupancy, ports with two holders, and in-use ports with no holder."""
    return holders.find_holder_mismatches(
        *read_tables(spark, data_dir, DEVICE_PORTS, DEVICES, REGISTRATIONS), run_date
    )


def port_state_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ports that changed in the inventory since the port table was written."""
    return ports.detect_state_changes(
        *read_tables(spark, data_dir, PORTS, DEVICE_PORTS, DEVICES)
    )


def reclaimable_ports(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find the ports still marked in use although all their customer's contracts have ended."""
    return ports.reclaimable_ports(
        *read_tables(spark, data_dir, DEVICE_PORTS, DEVICES, ACCOUNTS, CONTRACTS),
        run_date
    )


def unbilled_ports(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find the occupied ports whose customer has an active contract but no recent bill."""
    return ports.unbilled_ports(
        *read_tables(spark, data_dir, DEVICE_PORTS, ACCOUNTS, CONTRACTS, LEDGER),
        run_date
    )


def cross_tenant_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer codes that are assigned to ports and exist in both tenants."""
    return ports.cross_tenant_codes(
        *read_tables(spark, data_dir, PORTS, ACCOUNTS, HISTORY)
    )


def fiber_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report contract run coverage, the cause of any gap and the amount paid for each account migrated to fiber."""
    return coverage.audit_fiber_coverage(
        *read_tables(
            spark, data_dir, ACCOUNTS, ACCOUNT_LOG, PORTS, DEVICE_PORTS, LEDGER
        )
    )
