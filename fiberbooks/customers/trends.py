"""Customer and contract trends across monthly runs.

Every report first aggregates the history to one row per customer or contract and run, so each window partition
holds at most one row per run.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    date_sub,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from fiberbooks.functions.billing import (
    to_dollars,
    is_active,
    is_terminated,
    to_money,
    money_sum,
)
from fiberbooks.functions.ports import port_tenant
from fiberbooks.rates.conversion import with_rate

HISTORY_CUSTOMER_KEY = ["codigo_cliente", "tenant"]
ABSENT = "absent"


def aggregate_customer_runs(history: DataFrame) -> DataFrame:
    """Return one row per customer and run date. Amounts repeat across a customer's rows, so the maximum is used."""
    state = (
        when(bool_or(is_active("cont_estado")), "active")
        .when(bool_or(is_terminated("cont_estado")), "low")
        .otherwise("other")
    )
    return history.groupBy(*HISTORY_CUSTOMER_KEY, "fecha").agg(
        F.max("monto_abonado").alias("paid"),
        F.max("monto_facturado").alias("billed"),
        state.alias("state"),
        bool_or("cambio_tecnologia").alias("tech_changed"),
    )


def compute_monthly_deltas(history: DataFrame) -> DataFrame:
    """Return each customer's totals per run and the deltas from their previous run, regardless of gaps."""
    customer_window = Window.partitionBy(*HISTORY_CUSTOMER_KEY).orderBy("fecha")
    return aggregate_customer_runs(history).select(
        "tenant",
        "codigo_cliente",
        "fecha",
        lag("fecha").over(customer_window).alias("previous_fecha"),
        "paid",
        "billed",
        *(
            to_money(col(total) - lag(total).over(customer_window)).alias(
                f"{total}_delta"
            )
            for total in ("paid", "billed")
        ),
    )


def convert_totals_to_dollars(history: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each customer's totals per run in dollars, at the last rate quoted before the run date."""
    return with_rate(
        aggregate_customer_runs(history), rates, date_sub("fecha", 1)
    ).select(
        "tenant",
        "codigo_cliente",
        "fecha",
        "quote_date",
        "venta",
        to_dollars("paid").alias("paid_usd"),
        to_dollars("billed").alias("billed_usd"),
    )


def compute_work_trends(history: DataFrame, ports: DataFrame) -> DataFrame:
    """Aggregate customer counts and amounts per work and run.

    A customer linked to several works is attributed to the one with the lexicographically smallest id.
    """
    customer_works = ports.select(
        port_tenant().alias("tenant"), "codigo_cliente", "card_id"
    ).dropna()
    work_assignments = customer_works.groupBy(*HISTORY_CUSTOMER_KEY).agg(
        F.min("card_id").alias("card_id")
    )
    return (
        aggregate_customer_runs(history)
        .join(work_assignments, HISTORY_CUSTOMER_KEY)
        .groupBy("card_id", "fecha")
        .agg(
            count("*").alias("customers"),
            count_if(col("state") == "active").alias("active_customers"),
            count_if("tech_changed").alias("tech_changed"),
            money_sum("paid").alias("paid"),
            money_sum("billed").alias("billed"),
        )
    )


def count_status_transitions(history: DataFrame) -> DataFrame:
    """Count customers per tenant and run, grouped by their state in that run and in the tenant's previous run."""
    customer_window = Window.partitionBy(*HISTORY_CUSTOMER_KEY).orderBy("fecha")
    in_previous_run = lag("run_no").over(customer_window) == col("run_no") - 1
    states = _with_run_calendar(aggregate_customer_runs(history), history).select(
        "*",
        when(in_previous_run, lag("state").over(customer_window))
        .otherwise(ABSENT)
        .alias("state_before"),
        lead("fecha").over(customer_window).alias("seen_next"),
    )
    current_transition = when(
        col("run_no") > 1, _transition("fecha", col("state_before"), col("state"))
    )
    absent_next_run = ~col("seen_next").eqNullSafe(col("next_run"))
    exit_transition = when(
        absent_next_run, _transition("next_run", col("state"), lit(ABSENT))
    )
    transitions = states.select(
        "tenant", inline(array(current_transition, exit_transition))
    ).filter(isnotnull("fecha"))
    return transitions.groupBy(transitions.columns).agg(count("*").alias("customers"))


def build_status_spans(history: DataFrame) -> DataFrame:
    """Collapse each contract's snapshots into spans of consecutive runs with the same status."""
    contract_key = [*HISTORY_CUSTOMER_KEY, "inicio_contrato"]
    dated_contracts = history.filter(isnotnull("inicio_contrato"))
    statuses = dated_contracts.groupBy(*contract_key, "fecha").agg(
        F.max("cont_estado").alias("cont_estado")
    )
    # Gaps and islands: the run number minus the row number is constant within a span, so it identifies the span.
    span_id = col("run_no") - row_number().over(
        Window.partitionBy(*contract_key, "cont_estado").orderBy("run_no")
    )
    return (
        _with_run_calendar(statuses, history)
        .withColumn("span", span_id)
        .groupBy(*contract_key, "cont_estado", "span")
        .agg(
            F.min("fecha").alias("first_run"),
            F.max("fecha").alias("last_run"),
            count("*").alias("runs"),
        )
        .select(
            "tenant",
            "codigo_cliente",
            "inicio_contrato",
            "first_run",
            "last_run",
            "cont_estado",
            "runs",
        )
    )


def _with_run_calendar(df: DataFrame, history: DataFrame) -> DataFrame:
    """Add the tenant's `run_no` and `next_run`. The broadcast calendar has at most one row per tenant and day."""
    tenant_window = Window.partitionBy("tenant").orderBy("fecha")
    calendar = (
        history.select("tenant", "fecha")
        .distinct()
        .withColumns(
            {
                "run_no": row_number().over(tenant_window),
                "next_run": lead("fecha").over(tenant_window),
            }
        )
    )
    return df.join(broadcast(calendar), ["tenant", "fecha"])


def _transition(date_column: str, from_state: Column, to_state: Column) -> Column:
    return struct(
        col(date_column).alias("fecha"),
        from_state.alias("from_state"),
        to_state.alias("to_state"),
    )
