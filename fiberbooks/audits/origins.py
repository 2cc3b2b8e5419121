"""Data lineage for the amounts in a monthly close.

The same two history columns hold either an account's lifetime balances or its totals since migrating to fiber, and
those totals may come from the other tenant. The source can only be determined from the execution order of the steps.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when

from fiberbooks.functions.text import as_text


def trace_amount_lineage(
    history: DataFrame, run_date: date, totals_by_tenant: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the step that last wrote each customer's amounts on `run_date`, and the start date of those totals.

    `totals_by_tenant` holds the account totals of each tenant whose contract run was not a no-op, in execution order.
    A run first replaces its own rows (`cached_balance`), then overwrites the amounts in both tenants for the codes it
    has totals for (`own_ledger`, `other_ledger`). Rows that no run modified are marked `stored`.
    """
    amount_columns = ("monto_abonado", "monto_facturado")
    customers = (
        history.filter(col("fecha") == run_date)
        .groupBy("tenant", "codigo_cliente")
        .agg(
            count("*").alias("history_rows"),
            *(F.max(column).alias(column) for column in amount_columns)
        )
        .withColumns({"origin": lit("stored"), "fecha_inicio": lit(None).cast("date")})
    )
    for tenant, totals in totals_by_tenant.items():
        start_dates = totals.select(
            as_text("code").alias("codigo_cliente"), col("fecha_inicio").alias("start")
        )
        is_own_tenant = col("tenant") == tenant
        has_totals = isnotnull("start")
        ledger_origin = when(is_own_tenant, "own_ledger").otherwise("other_ledger")
        updated_columns = {
            "origin": when(has_totals, ledger_origin)
            .when(is_own_tenant, "cached_balance")
            .otherwise(col("origin")),
            "fecha_inicio": when(has_totals, col("start")).when(
                ~is_own_tenant, col("fecha_inicio")
            ),
        }
        customers = (
            customers.join(start_dates, "codigo_cliente", "left")
            .withColumns(updated_columns)
            .drop("start")
        )
    return customers.select(
        "tenant",
        "codigo_cliente",
        "history_rows",
        "origin",
        "fecha_inicio",
        *amount_columns
    )
