"""Find ports whose state is inconsistent with the stored table, contracts or billing."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    datediff,
    isnotnull,
    isnull,
    least,
    lit,
    upper,
    when,
)

from fiberbooks import rules
from fiberbooks.customers.accounts import get_account_codes, get_customer_ports
from fiberbooks.functions.billing import contract_end, is_active, is_ordinary_bill
from fiberbooks.functions.ports import port_in_use, port_tenant
from fiberbooks.functions.text import as_text, digits_or_null
from fiberbooks.network.inventory import (
    DEVICE_KEY,
    get_access_points,
    get_labelled_devices,
)
from fiberbooks.operators.joins import lookup_join, restrict_to_keys
from fiberbooks.sources.tables import ACCOUNT_KEY, CUSTOMER_KEY

UNBILLED_DAYS = 90


def detect_state_changes(
    ports: DataFrame, device_ports: DataFrame, devices: DataFrame
) -> DataFrame:
    """Return ports `added`, `removed`, `connected`, `disconnected` or `reassigned` since the port table was written.

    A port counts as added only if its access point's label is already in the table.
    """
    tracked_naps = restrict_to_keys(get_access_points(devices), ports, ["nap"]).select(
        *DEVICE_KEY, lit(True).alias("tracked")
    )
    code = digits_or_null("codigo_cliente")
    inventory_ports = device_ports.select(
        *DEVICE_KEY, as_text("id").alias("id"), code.alias("new_code")
    )
    current_state = lookup_join(
        inventory_ports, tracked_naps, DEVICE_KEY, "left"
    ).fillna({"tracked": False})
    previous_state = ports.select(
        "id", code.alias("old_code"), lit(True).alias("stored")
    )
    old_code = col("old_code")
    new_code = col("new_code")
    change_kind = (
        when(isnull("tracked"), "removed")
        .when(isnull("stored"), when(col("tracked"), "added"))
        .when(old_code.isNull() & new_code.isNotNull(), "connected")
        .when(old_code.isNotNull() & new_code.isNull(), "disconnected")
        .when(old_code != new_code, "reassigned")
    )
    changes = previous_state.join(current_state, "id", "full").select(
        "id", change_kind.alias("change_kind"), old_code, new_code
    )
    return changes.filter(isnotnull("change_kind"))


def reclaimable_ports(
    device_ports: DataFrame,
    devices: DataFrame,
    accounts: DataFrame,
    contracts: DataFrame,
    run_date: date,
) -> DataFrame:
    """Return ports still in use although all their customer's contracts ended before the run date."""
    end_date = coalesce(contract_end(), lit(run_date))
    account_end_dates = contracts.groupBy(*ACCOUNT_KEY).agg(
        F.max(end_date).alias("ended_on")
    )
    grouped_by_customer = account_end_dates.join(
        get_account_codes(accounts), ACCOUNT_KEY
    ).groupBy(*CUSTOMER_KEY)
    churned_customers = grouped_by_customer.agg(
        F.max("ended_on").alias("ended_on")
    ).filter(col("ended_on") < run_date)
    ports_in_use = get_customer_ports(
        device_ports.filter(port_in_use()), "id", *DEVICE_KEY
    )
    labels = get_labelled_devices(devices).select(*DEVICE_KEY, "nap")
    return lookup_join(
        lookup_join(ports_in_use, churned_customers, CUSTOMER_KEY),
        labels,
        DEVICE_KEY,
        "left",
        skewed_like=device_ports,
    ).select(
        col("id").alias("port_id"),
        "nap",
        "tenant",
        "code",
        "ended_on",
        datediff(lit(run_date), "ended_on").alias("idle_days"),
    )


def unbilled_ports(
    device_ports: DataFrame,
    accounts: DataFrame,
    contracts: DataFrame,
    ledger: DataFrame,
    run_date: date,
) -> DataFrame:
    """Return occupied ports whose customer was not billed in the last 90 days despite an older active contract."""
    window_start = run_date - timedelta(days=UNBILLED_DAYS - 1)
    bills = ledger.filter(is_ordinary_bill() & (col("entry_date") <= run_date))
    last_bill_dates = bills.groupBy(*ACCOUNT_KEY).agg(
        F.max("entry_date").alias("last_bill_on")
    )
    billable_contracts = contracts.filter(
        is_active("status") & (col("from_date") < window_start)
    )
    unbilled_customers = (
        get_account_codes(accounts)
        .join(last_bill_dates, ACCOUNT_KEY, "left")
        .join(
            billable_contracts.select(
                *ACCOUNT_KEY, lit(True).alias("billable")
            ).distinct(),
            ACCOUNT_KEY,
            "left",
        )
        .groupBy(*CUSTOMER_KEY)
        .agg(
            F.max("last_bill_on").alias("last_bill_on"),
            bool_or("billable").alias("billable"),
        )
        .filter(
            col("billable")
            & (isnull("last_bill_on") | (col("last_bill_on") < window_start))
        )
    )
    occupied_ports = get_customer_ports(
        device_ports.filter(upper("estado") == rules.OCCUPIED_STATE), "id"
    )
    return lookup_join(occupied_ports, unbilled_customers, CUSTOMER_KEY).select(
        col("id").alias("port_id"), "tenant", "code", "last_bill_on"
    )


def cross_tenant_codes(
    ports: DataFrame, accounts: DataFrame, history: DataFrame
) -> DataFrame:
    """Return codes billed by both tenants, with counts of the ports and history rows either run could overwrite."""
    tenant = col("tenant")
    tenant_flags = [bool_or(tenant == name) for name in rules.TENANTS]
    shared_codes = (
        get_account_codes(accounts)
        .groupBy("code")
        .agg(least(*tenant_flags).alias("shared"))
        .filter("shared")
    )
    port_counts = (
        ports.withColumn("tenant", port_tenant())
        .groupBy("codigo_cliente")
        .agg(
            *(
                count_if(tenant == name).alias(f"{name}_ports")
                for name in rules.TENANTS
            ),
            count_if(tenant.isNull()).alias("unsealed_ports"),
        )
    )
    history_counts = history.groupBy("codigo_cliente").agg(
        *(count_if(tenant == name).alias(f"{name}_history") for name in rules.TENANTS)
    )
    return (
        shared_codes.select("code", as_text("code").alias("codigo_cliente"))
        .join(port_counts, "codigo_cliente")
        .join(history_counts, "codigo_cliente", "left")
        .drop("codigo_cliente")
        .fillna(0)
    )
