"""Account log and ticket streams, whose events may be duplicated or arrive arbitrarily late.

To deduplicate them, Spark's state store holds a compact key for every distinct event seen so far.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    isnull,
    lag,
    lit,
    sequence,
    sha2,
    unhex,
    unix_date,
    when,
)

from fiberbooks.customers.accounts import get_account_codes
from fiberbooks.functions.billing import is_fiber_move, is_resolved_tech_change
from fiberbooks.functions.dates import month_start
from fiberbooks.functions.text import all_present
from fiberbooks.sources.tables import (
    ACCOUNT_KEY,
    ACCOUNT_LOG,
    ACCOUNTS,
    CUSTOMER_KEY,
    TICKETS,
    define_table,
)
from fiberbooks.streaming.accounts import join_accounts
from fiberbooks.streaming.sinks import (
    StreamConfig,
    StreamOutputs,
    KeyedTable,
    repartition_for_write,
)

MATCH_WINDOW = timedelta(days=14)
EPISODE_GAP = timedelta(days=7)
_MATCH_BUCKET_DAYS = 7
_TICKET_CUSTOMER_KEY = ["codigo_cliente", "tenant"]
_TICKET_AGGREGATIONS = {"first_opened": F.min, "last_opened": F.max, "tickets": F.sum}

LANDED_LOG = define_table(
    "landed_log",
    partition_by=("tenant", "month_start"),
    **ACCOUNT_LOG.types,
    month_start="date",
)
REJECTED_LOG = define_table("rejected_log", **ACCOUNT_LOG.types, reason="string")
TICKET_MATCHES = define_table(
    "ticket_matches",
    tenant="string",
    code="bigint",
    fecha_cierre="timestamp_ntz",
    logged_at="timestamp_ntz",
)
REPEAT_EPISODES = define_table(
    "repeat_episodes",
    tenant="string",
    codigo_cliente="bigint",
    first_opened="timestamp_ntz",
    last_opened="timestamp_ntz",
    tickets="bigint",
)


def follow_account_log(feed: StreamConfig) -> StreamOutputs:
    """Deduplicate the log and partition it by tenant and month. Rows with no account or timestamp are quarantined.

    The text columns can be long, so the deduplication state stores their hashes.

    A backlog spans all months, so it is repartitioned first to keep every task from writing a small file to every
    partition. Later batches touch only a few months and skip that shuffle.
    """
    reason = when(isnull("customer_id"), "no account").when(
        isnull("logged_at"), "no time"
    )
    digests = {
        f"{column}_digest": unhex(sha2(column, 256))
        for column in ("log_action", "new_value")
    }
    log = feed.stream(ACCOUNT_LOG).withColumns(digests)
    dedup_keys = [*ACCOUNT_KEY, "logged_at", *digests]
    valid_df, rejected_df = (
        log.filter(condition).dropDuplicates(dedup_keys)
        for condition in (reason.isNull(), reason.isNotNull())
    )
    month_column = {"month_start": month_start("logged_at")}
    valid_df = valid_df.withColumns(month_column)
    if (backlog := feed.backlog(ACCOUNT_LOG, LANDED_LOG)) is not None:
        valid_df = repartition_for_write(
            LANDED_LOG,
            valid_df,
            backlog.filter(reason.isNull()).withColumns(month_column),
        )
    return {
        LANDED_LOG: valid_df,
        REJECTED_LOG: rejected_df.withColumn("reason", reason),
    }


def summarize_landed_log(landed_log: DataFrame) -> DataFrame:
    """Return the row count, distinct account count and latest timestamp for each tenant and month."""
    return landed_log.groupBy(*LANDED_LOG.partition_by).agg(
        count("*").alias("log_rows"),
        count_distinct("customer_id").alias("accounts"),
        F.max("logged_at").alias("last_logged"),
    )


def follow_ticket_matches(feed: StreamConfig) -> StreamOutputs:
    """Match resolved technology changes to the customer's moves to fiber up to 14 days before or after.

    The stream-stream join is keyed on customer and week. This spreads a high-volume house code across many tasks and
    compares its tickets only with moves close in time. A match is emitted once both of its events have arrived.
    """

    def week_bucket(timestamp: Column) -> Column:
        return floor(unix_date(timestamp.cast("date")) / _MATCH_BUCKET_DAYS)

    closed_at = col("fecha_cierre")
    logged_at = col("logged_at")
    tickets = (
        feed.stream(TICKETS)
        .filter(
            is_resolved_tech_change() & all_present("codigo_cliente", "fecha_cierre")
        )
        .select("tenant", col("codigo_cliente").alias("code"), closed_at)
        .dropDuplicates()
        .withColumn(
            "week",
            explode(
                sequence(
                    week_bucket(closed_at - MATCH_WINDOW),
                    week_bucket(closed_at + MATCH_WINDOW),
                )
            ),
        )
    )
    valid_moves = (
        feed.stream(ACCOUNT_LOG)
        .filter(is_fiber_move() & logged_at.isNotNull())
        .select(*ACCOUNT_KEY, logged_at)
    )
    sampled_moves = feed.some_arrivals(ACCOUNT_LOG).filter(is_fiber_move())
    moves_with_codes = join_accounts(
        valid_moves, get_account_codes(feed.at_rest(ACCOUNTS)), sampled_moves
    )
    fiber_moves = (
        moves_with_codes.select(*CUSTOMER_KEY, logged_at)
        .dropDuplicates()
        .withColumn("week", week_bucket(logged_at))
    )
    in_match_window = logged_at.between(
        closed_at - MATCH_WINDOW, closed_at + MATCH_WINDOW
    )
    return {
        TICKET_MATCHES: tickets.join(fiber_moves, [*CUSTOMER_KEY, "week"]).filter(
            in_match_window
        )
    }


def repeat_episodes(days: DataFrame) -> DataFrame:
    """Sessionize each customer's daily tickets, splitting on gaps of seven days or more; keep multi-ticket episodes."""
    customer_window = Window.partitionBy(*_TICKET_CUSTOMER_KEY).orderBy("day")
    return (
        days.withColumn(
            "after_gap",
            col("first_opened")
            >= lag("last_opened").over(customer_window) + EPISODE_GAP,
        )
        .withColumn("episode", count_if("after_gap").over(customer_window))
        .groupBy(*_TICKET_CUSTOMER_KEY, "episode")
        .agg(
            *(
                agg_fn(column).alias(column)
                for column, agg_fn in _TICKET_AGGREGATIONS.items()
            )
        )
        .filter(col("tickets") > 1)
        .select(REPEAT_EPISODES.columns)
    )


TICKET_DAYS = KeyedTable(
    define_table("ticket_days", **REPEAT_EPISODES.types, day="date"),
    [*_TICKET_CUSTOMER_KEY, "day"],
    _TICKET_AGGREGATIONS,
    reports={REPEAT_EPISODES: repeat_episodes},
)


def follow_ticket_episodes(feed: StreamConfig) -> StreamOutputs:
    """Aggregate distinct tickets per customer and day, and publish the episodes derived from them.

    Same-day tickets always share an episode, whereas a late ticket can merge two episodes. Daily aggregation also
    limits a high-volume house code to one row per day; a session window would send all its tickets to a single task.
    """
    opened_at = col("fecha_apertura")
    tickets = (
        feed.stream(TICKETS)
        .select(*_TICKET_CUSTOMER_KEY, opened_at)
        .dropna()
        .dropDuplicates()
    )
    agg_inputs = {
        "day": opened_at.cast("date"),
        "first_opened": opened_at,
        "last_opened": opened_at,
        "tickets": lit(1),
    }
    return {TICKET_DAYS: tickets.withColumns(agg_inputs)}
