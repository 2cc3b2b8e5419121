"""Sketch-based approximate aggregations. Each takes one pass and shuffles fixed-size sketches instead of rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    substring_index,
)

from fiberbooks.functions.billing import (
    from_cents,
    is_ordinary_bill,
    is_payment,
    to_cents,
)
from fiberbooks.functions.dates import day_of_month_number, month_number, month_start
from fiberbooks.functions.text import all_present
from fiberbooks.operators.merge import union_all

# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
TRAILING_MONTHS = 12

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A KLL sketch of this size has a normalized rank error below 0.15% with 99% confidence.
QUANTILE_SKETCH_SIZE = 2048

# A frequent-items sketch with 2,048 counters overestimates a count by at most 0.17% of the rows. A 0.75% threshold
# therefore includes every key with a 1% share and none below 0.5%, and fewer than 200 keys can qualify.
HEAVY_HITTER_COUNTERS = 2048
HEAVY_HITTER_MIN_SHARE = 0.0075
MAX_HEAVY_HITTERS = 200
# Each task builds a sketch. They are merged in two stages so that no single task has to read them all.
_MERGE_TASKS = 256


def estimate_paying_accounts(ledger: DataFrame) -> DataFrame:
    """Estimate monthly and trailing 12-month distinct paying accounts per tenant and month.

    The trailing estimate merges twelve monthly sketches, so the ledger is scanned only once.
    """
    payments = ledger.filter(
        is_payment() & (col("amount") > 0) & all_present("customer_id", "entry_date")
    )
    monthly = payments.groupBy("tenant", month_number("entry_date").alias("month")).agg(
        count("*").alias("payments"),
        hll_sketch_agg("customer_id", DISTINCT_SKETCH_BITS).alias("payers"),
    )
    year_window = (
        Window.partitionBy("tenant")
        .orderBy("month")
        .rangeBetween(1 - TRAILING_MONTHS, Window.currentRow)
    )
    return monthly.select(
        "tenant",
        day_of_month_number("month").alias("month_start"),
        "payments",
        hll_sketch_estimate("payers").alias("payers_month"),
        hll_sketch_estimate(hll_union_agg("payers").over(year_window)).alias(
            "payers_year"
        ),
    )


def estimate_bill_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of bill amounts per tenant and month, excluding credit notes.

    The sketch stores integer cents, so each estimate is exactly one of the input amounts.
    """
    bills = ledger.filter(is_ordinary_bill() & all_present("amount", "entry_date"))
    monthly = bills.groupBy(
        "tenant", month_start("entry_date").alias("month_start")
    ).agg(
        count("*").alias("bills"),
        kll_sketch_agg_bigint(to_cents("amount"), QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    cents = {
        name: kll_sketch_get_quantile_bigint("sketch", lit(rank))
        for name, rank in QUANTILES.items()
    }
    return monthly.withColumns(
        {name: from_cents(value) for name, value in cents.items()}
    ).drop("sketch")


def find_heavy_hitters(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Find the (`tenant`, `holder_id`) keys that account for about 1% or more of each named DataFrame's rows."""
    return union_all(
        [_find_source_heavy_hitters(name, df) for name, df in sources.items()]
    )


def _find_source_heavy_hitters(source_name: str, df: DataFrame) -> DataFrame:
    holders = df.filter(isnotnull("holder_id")).select(
        concat_ws(":", "tenant", "holder_id").alias("holder")
    )
    num_counters = lit(HEAVY_HITTER_COUNTERS)
    sketch = call_function("approx_top_k_accumulate", col("holder"), num_counters)
    merge_groups = holders.withColumn(
        "merger", spark_partition_id() % _MERGE_TASKS
    ).groupBy("merger")
    partial_sketches = merge_groups.agg(
        count("*").alias("rows"), sketch.alias("sketch")
    )
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), num_counters)
    top_k = call_function(
        "approx_top_k_estimate", merged_sketch, lit(MAX_HEAVY_HITTERS)
    )
    summary = partial_sketches.groupBy(lit(source_name)).agg(
        F.sum("rows").alias("total"), top_k.alias("top")
    )
    item_counts = summary.select("total", inline("top"))
    return item_counts.filter(
        col("count") >= HEAVY_HITTER_MIN_SHARE * col("total")
    ).select(
        lit(source_name).alias("source_table"),
        substring_index("item", ":", 1).alias("tenant"),
        substring_index("item", ":", -1).cast("bigint").alias("holder_id"),
        col("count").alias("row_estimate"),
    )
