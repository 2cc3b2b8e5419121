"""Reports on the utilization of built network capacity.

The port table repeats an access point's `bocas` and `ocupacion` on each of its ports, so they are aggregated per
access point before summing to avoid double counting.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    grouping,
    isnotnull,
    isnull,
    lead,
    lit,
    sequence,
    try_divide,
    when,
    year,
)

from fiberbooks import rules
from fiberbooks.functions.billing import zero_if_null
from fiberbooks.functions.dates import day_of_month_number, month_number
from fiberbooks.functions.ports import port_tenant
from fiberbooks.functions.text import digits_or_null
from fiberbooks.operators.lists import aggregate_sorted_list
from fiberbooks.operators.merge import union_all

PACE_WINDOW_DAYS = 180


def work_take_up(ports: DataFrame) -> DataFrame:
    """Return each work's ports, access points, capacity, occupancy, customers per tenant and wholesale ports."""
    linked_ports = ports.filter(isnotnull("card_id"))
    per_nap = linked_ports.groupBy("card_id", "nap").agg(
        count("*").alias("ports"),
        F.max("bocas").alias("bocas"),
        F.max("ocupacion").alias("ocupacion"),
        count_if(isnotnull("empresa") & isnull("fecha_baja")).alias("wholesale_ports"),
    )
    has_label = isnotnull("nap")
    per_work = per_nap.groupBy("card_id").agg(
        F.sum("ports").alias("ports"),
        count("nap").alias("naps"),
        zero_if_null(F.sum(when(has_label, col("bocas")))).alias("capacity"),
        zero_if_null(F.sum(when(has_label, col("ocupacion")))).alias("occupied"),
        F.sum("wholesale_ports").alias("wholesale_ports"),
    )
    customers = _get_sealed_codes(linked_ports, "card_id").distinct().groupBy("card_id")
    per_tenant = customers.agg(
        *(count_if(col("tenant") == tenant).alias(tenant) for tenant in rules.TENANTS)
    )
    return per_work.join(per_tenant, "card_id", "left").select(
        "card_id",
        "ports",
        "naps",
        "capacity",
        "occupied",
        _take_up_rate(),
        *(
            zero_if_null(tenant).alias(f"{tenant}_customers")
            for tenant in rules.TENANTS
        ),
        "wholesale_ports",
    )


def build_occupancy_rollup(work_naps: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Roll up access point occupancy by work type and quote year, by work type alone, and overall."""
    per_work = work_naps.groupBy("card_id").agg(
        lit(1).alias("works"),
        count("*").alias("naps"),
        count_if(isnull("ocupacion")).alias("unknown_naps"),
        count_if((col("bocas") > 0) & (col("ocupacion") >= col("bocas"))).alias(
            "full_naps"
        ),
        F.sum("bocas").alias("capacity"),
        F.sum("ocupacion").alias("occupied"),
    )
    measures = per_work.columns[1:]
    quote_year = year(col("fecha_presupuesto").try_cast("date")).alias("quote_year")
    works = per_work.join(
        descriptions.select("card_id", "tipo_obra", quote_year), "card_id", "left"
    )
    level = get(
        lit(["type_year", "type", "all"]),
        grouping("tipo_obra") + grouping("quote_year"),
    )
    totals = works.rollup("tipo_obra", "quote_year").agg(
        level.alias("total_level"),
        *(F.sum(measure).alias(measure) for measure in measures),
    )
    # A rollup of empty input returns no rows, so ensure the grand total row exists.
    grand_total = work_naps.sparkSession.range(1).select(
        lit("all").alias("total_level")
    )
    levels = union_all([totals, grand_total]).groupBy(
        "total_level", "tipo_obra", "quote_year"
    )
    return levels.agg(
        *(zero_if_null(F.sum(measure)).alias(measure) for measure in measures)
    ).select("*", _take_up_rate())


def build_activation_curve(ports: DataFrame, run_date: date) -> DataFrame:
    """Return monthly and cumulative port activations for each work, from its first activation to the run date."""
    activation_month = when(col("fecha_alta") <= run_date, month_number("fecha_alta"))
    monthly_counts = (
        ports.filter(isnotnull("card_id"))
        .groupBy("card_id", activation_month.alias("busy_month"))
        .count()
    )
    work_window = Window.partitionBy("card_id")
    ordered_window = work_window.orderBy(asc_nulls_last("busy_month"))
    intervals = monthly_counts.select(
        "*",
        F.sum("count").over(work_window).alias("ports"),
        F.min("busy_month").over(work_window).alias("first_month"),
        F.sum("count").over(ordered_window).alias("cumulative"),
        coalesce(
            lead("busy_month").over(ordered_window) - 1, month_number(run_date)
        ).alias("quiet_until"),
    )
    month = col("month")
    return intervals.withColumn(
        "month", explode(sequence("busy_month", "quiet_until"))
    ).select(
        "card_id",
        day_of_month_number(month).alias("month_start"),
        (month - col("first_month")).alias("age_months"),
        when(month == col("busy_month"), col("count")).otherwise(0).alias("activated"),
        "cumulative",
        (col("cumulative") / col("ports")).alias("share"),
    )


def days_to_full(ports: DataFrame, run_date: date) -> DataFrame:
    """Estimate days until each access point is full at its trailing 180-day activation rate; null if it never fills."""
    is_recent = col("fecha_alta").between(
        run_date - timedelta(days=PACE_WINDOW_DAYS - 1), run_date
    )
    naps = (
        ports.filter(isnotnull("nap"))
        .groupBy("nap")
        .agg(
            F.max("bocas").alias("capacity"),
            zero_if_null(F.max("ocupacion")).alias("occupied"),
            count_if(is_recent).alias("recent"),
        )
    )
    free_ports = col("capacity") - col("occupied")
    days = when(free_ports <= 0, 0).otherwise(
        ceil(try_divide(free_ports * PACE_WINDOW_DAYS, "recent"))
    )
    return naps.filter(col("capacity") > 0).withColumn("days_to_full", days)


def build_customer_lists(ports: DataFrame) -> DataFrame:
    """Concatenate customer codes per tenant and access point in lexicographic order, keeping duplicates."""
    code_lists = aggregate_sorted_list(
        _get_sealed_codes(ports, "nap"), "codigo_cliente", by=["nap", "tenant"]
    )
    return code_lists.select(
        "tenant", "nap", col("count").alias("ports"), col("list").alias("codes")
    )


def _get_sealed_codes(ports: DataFrame, group_col: str) -> DataFrame:
    codes = ports.select(
        group_col,
        port_tenant().alias("tenant"),
        digits_or_null("codigo_cliente").alias("codigo_cliente"),
    )
    return codes.dropna()


def _take_up_rate() -> Column:
    return try_divide("occupied", "capacity").alias("take_up")
