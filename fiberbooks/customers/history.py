"""Contract history: a monthly snapshot per tenant, updated with technology changes and ledger totals.

Both updates join on the customer code without the tenant. If the tenants share a code, one tenant's values overwrite
the other's rows, and the tenant that runs last wins. The `cross_tenant_codes` query lists such codes.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    explode_outer,
    isnotnull,
    lit,
    struct,
    when,
)

from fiberbooks.customers.accounts import with_distinct_categories
from fiberbooks.functions.billing import contract_end, is_resolved_tech_change
from fiberbooks.functions.text import as_text
from fiberbooks.operators.joins import lookup_join
from fiberbooks.operators.merge import replace_slice, union_all, update_by_key
from fiberbooks.sources.tables import (
    ACCOUNT_KEY,
    CUSTOMER_KEY,
    CUSTOMER_RUN_KEY,
    TECH_CHANGE_COLUMNS,
)


def build_contract_snapshot(
    customers: DataFrame, accounts: DataFrame, contracts: DataFrame, run_date: date
) -> DataFrame:
    """Return one row per customer account, contract and category, with nulls for a missing contract or category.

    An account's cached balances repeat on all its rows, so they must never be summed across them.
    """
    customer_accounts = with_distinct_categories(
        lookup_join(accounts, customers, CUSTOMER_KEY, "left_semi")
    ).select(
        *ACCOUNT_KEY,
        "code",
        "total_payed",
        "total_credit",
        col("categories.category_name").alias("category_names"),
    )
    contract_terms = contracts.select(
        *ACCOUNT_KEY, "from_date", "status", contract_end().alias("end")
    )
    # Add a placeholder row for each account without contracts, so the skewed contracts can be the join's left side.
    placeholders = customer_accounts.select(*ACCOUNT_KEY).join(
        contracts.select(*ACCOUNT_KEY).distinct(), ACCOUNT_KEY, "left_anti"
    )
    return lookup_join(
        union_all([contract_terms, placeholders]),
        customer_accounts,
        ACCOUNT_KEY,
        skewed_like=contracts,
    ).select(
        lit(run_date).alias("fecha"),
        "tenant",
        as_text("code").alias("codigo_cliente"),
        col("from_date").alias("inicio_contrato"),
        col("total_payed").alias("monto_abonado"),
        col("total_credit").alias("monto_facturado"),
        col("status").alias("cont_estado"),
        col("end").alias("fin_contrato"),
        explode_outer("category_names").alias("cus_categoria"),
    )


def append_snapshot(
    history: DataFrame, snapshot: DataFrame, tenant: str, run_date: date
) -> DataFrame:
    """Append a snapshot to the history, overwriting any existing rows for the same tenant and run date."""
    return replace_slice(history, snapshot, {"fecha": run_date, "tenant": tenant})


def get_resolved_tickets(tickets: DataFrame) -> DataFrame:
    """Return the resolved technology changes as `tenant`, `codigo_cliente` and close time `fecha_cambio_tec`."""
    resolved_tickets = tickets.filter(is_resolved_tech_change())
    return resolved_tickets.select(
        "tenant", "codigo_cliente", col("fecha_cierre").alias("fecha_cambio_tec")
    )


def latest_ticket(resolved_tickets: DataFrame) -> DataFrame:
    """Return the latest technology change for each customer. A null close time is treated as the latest."""
    latest_close_time = when(
        bool_and(isnotnull("fecha_cambio_tec")), F.max("fecha_cambio_tec")
    )
    by_customer = resolved_tickets.filter(isnotnull("codigo_cliente")).groupBy(
        "tenant", "codigo_cliente"
    )
    return by_customer.agg(latest_close_time.alias("fecha_cambio_tec"))


def tech_changes(tickets: DataFrame, customers: DataFrame) -> DataFrame:
    """Return history updates, keyed by `codigo_cliente`, for one tenant's customers who changed technology."""
    latest_tickets = latest_ticket(get_resolved_tickets(tickets)).withColumnRenamed(
        "codigo_cliente", "code"
    )
    return latest_tickets.join(customers, CUSTOMER_KEY, "left_semi").select(
        as_text("code").alias("codigo_cliente"),
        lit(True).alias("cambio_tecnologia"),
        "fecha_cambio_tec",
    )


def flag_tech_change(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the updates from `tech_changes` to the matching customers' rows in every month."""
    return update_by_key(history, ["codigo_cliente"], changes)


def find_outdated_flags(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each update from `tech_changes` with every run date and tenant in which it would modify a row."""
    stored_flags = history.select(
        *CUSTOMER_RUN_KEY, struct(*TECH_CHANGE_COLUMNS).alias("stored")
    )
    joined = lookup_join(stored_flags, changes, ["codigo_cliente"])
    return (
        joined.filter(col("stored") != struct(*TECH_CHANGE_COLUMNS))
        .drop("stored")
        .distinct()
    )


def find_changed_flags(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows of `before` whose flags differ in `after`, with the flags as `old_` and `new_` columns.

    Rows have no unique key, but a run sets the same flags on all of a customer's rows. If those rows have mixed
    flags in `after`, the run did not update them.
    """
    flags = struct(*TECH_CHANGE_COLUMNS)
    flag_bounds = after.groupBy(*CUSTOMER_RUN_KEY).agg(
        F.min(flags).alias("new"), F.max(flags).alias("greatest")
    )
    changed = lookup_join(
        before, flag_bounds.filter(col("new") == col("greatest")), CUSTOMER_RUN_KEY
    ).filter(flags != col("new"))
    return changed.select(
        *(
            (
                col(column).alias(f"old_{column}")
                if column in TECH_CHANGE_COLUMNS
                else column
            )
            for column in before.columns
        ),
        *(col("new")[column].alias(f"new_{column}") for column in TECH_CHANGE_COLUMNS),
    )


def build_amount_changes(totals: DataFrame) -> DataFrame:
    """Convert one tenant's account totals to history updates keyed by `codigo_cliente`."""
    return totals.select(
        as_text("code").alias("codigo_cliente"),
        col("pagado").alias("monto_abonado"),
        col("facturado").alias("monto_facturado"),
    )


def restate_amounts(
    history: DataFrame, changes: DataFrame, run_date: date
) -> DataFrame:
    """Apply the updates from `build_amount_changes` to the run date's rows; earlier months bypass the join."""
    restated = update_by_key(
        history.filter(col("fecha") == run_date), ["codigo_cliente"], changes
    )
    return replace_slice(history, restated, {"fecha": run_date})
