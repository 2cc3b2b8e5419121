"""Access point and port queries over a directory of extracts and stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fiberbooks.functions.billing import is_fiber_move
from fiberbooks.network import capacity, inventory
from fiberbooks.rules import DEFAULT_RUN_DATE, FIRST_REPORTED_MONTH
from fiberbooks.sources.scratch import materialize
from fiberbooks.sources.store import read_table, read_tables
from fiberbooks.sources.tables import (
    ACCOUNT_LOG,
    ACCOUNTS,
    DEVICE_PORTS,
    DEVICES,
    PORTS,
    REGISTRATIONS,
    TASK_EXPORTS,
    WORK_NAPS,
    move_tenant_first,
)
from fiberbooks.works.descriptions import (
    build_descriptions,
    extract_finished_versions,
    get_latest_descriptions,
    explode_naps,
)


def nap_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ports in use per device label and capacity, across the whole network."""
    return inventory.nap_occupancy(*read_tables(spark, data_dir, DEVICES, DEVICE_PORTS))


def port_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ports of the access points referenced by finished works, with totals, customer and seal."""
    exports, devices, device_ports = read_tables(
        spark, data_dir, TASK_EXPORTS, DEVICES, DEVICE_PORTS
    )
    return inventory.build_port_inventory(
        devices, device_ports, explode_naps(build_descriptions(exports))
    )


def fiber_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the account log rows that record a migration to fiber."""
    return read_table(spark, data_dir, ACCOUNT_LOG).filter(is_fiber_move())


def nap_customer_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each access point's customer codes per tenant as a comma-separated string."""
    return capacity.build_customer_lists(read_table(spark, data_dir, PORTS))


def work_take_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each work's capacity, occupancy, take-up and customers."""
    return capacity.work_take_up(read_table(spark, data_dir, PORTS))


def work_activation_curve(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report monthly port activations for each work."""
    return capacity.build_activation_curve(read_table(spark, data_dir, PORTS), run_date)


def nap_days_to_full(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Estimate the days until each access point runs out of ports."""
    return capacity.days_to_full(read_table(spark, data_dir, PORTS), run_date)
