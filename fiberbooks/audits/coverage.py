"""Audit whether the monthly contract run covers every account that migrated to fiber."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    collect_set,
    isnotnull,
    isnull,
    when,
)

from fiberbooks.functions.billing import is_payment, money_sum, zero_if_null
from fiberbooks.functions.ports import port_code, port_tenant
from fiberbooks.ledger.entries import get_entries_since
from fiberbooks.network.activation import fiber_moves
from fiberbooks.operators.joins import lookup_join
from fiberbooks.operators.merge import union_all
from fiberbooks.sources.scratch import materialize
from fiberbooks.sources.tables import ACCOUNT_KEY


def audit_fiber_coverage(
    accounts: DataFrame,
    account_log: DataFrame,
    ports: DataFrame,
    device_ports: DataFrame,
    ledger: DataFrame,
) -> DataFrame:
    """Return each account that migrated to fiber with its migration date, a `finding` and the total `paid` since.

    An account is covered (`followed`) if a stored port matches its tenant and code. Otherwise the matching port is
    only in the inventory (`not_loaded`), or the code appears on a port without a seal (`unsealed`), only on the other
    tenant's ports (`other_tenant`), or on no port (`no_port`).
    """
    migrations = fiber_moves(account_log).withColumnRenamed("fecha_alta", "moved_on")
    migrated = materialize(
        migrations.join(accounts.select(*ACCOUNT_KEY, "code"), ACCOUNT_KEY)
    )
    payments = ledger.filter(is_payment()).select(*ACCOUNT_KEY, "entry_date", "amount")
    totals = (
        get_entries_since(payments, migrated, "moved_on")
        .groupBy(*ACCOUNT_KEY)
        .agg(money_sum("amount").alias("paid"))
    )
    finding = (
        when(array_contains("stored_for", col("tenant")), "followed")
        .when(array_contains("in_inventory_for", col("tenant")), "not_loaded")
        .when(col("unsealed"), "unsealed")
        .when(isnotnull("unsealed"), "other_tenant")
        .otherwise("no_port")
    )
    enriched = lookup_join(
        migrated, _get_port_tenants_by_code(ports, device_ports), ["code"], "left"
    ).join(totals, ACCOUNT_KEY, "left")
    return enriched.select(
        "tenant",
        "customer_id",
        "code",
        "moved_on",
        finding.alias("finding"),
        zero_if_null("paid").alias("paid"),
    )


def _get_port_tenants_by_code(ports: DataFrame, device_ports: DataFrame) -> DataFrame:
    """Collect each code's tenants from both port tables and flag codes that have an unsealed port."""
    tables = {"stored_for": ports, "in_inventory_for": device_ports}
    port_code_dfs = [
        df.select(port_code().alias("code"), port_tenant().alias(name), "precinto")
        for name, df in tables.items()
    ]
    grouped_by_code = union_all(port_code_dfs).filter(isnotnull("code")).groupBy("code")
    return grouped_by_code.agg(
        *(collect_set(name).alias(name) for name in tables),
        bool_or(isnull("precinto")).alias("unsealed")
    )
