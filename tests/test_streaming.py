"""Test that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import substring

from fiberbooks.operators.merge import get_latest_records
from fiberbooks.sources import tables
from fiberbooks.sources.store import SourceError, read_table
from fiberbooks.statements import load_sql
from fiberbooks.streaming import billing, current, events
from fiberbooks.streaming.sinks import StreamConfig, KeyedTable, read_appended
from tests.awkward import EdgeCaseTables
from tests.builders import add_parquet_file, to_multiset
from tests.compare import assert_matches_sql, connect

STREAMS = {
    "stream_fx_quotes": (current.follow_rates, current.CURRENT_RATES),
    "stream_work_descriptions": (
        current.follow_descriptions,
        current.CURRENT_DESCRIPTIONS,
    ),
    "stream_activation_dates": (
        current.follow_activation_dates,
        current.ACTIVATION_DATES,
    ),
    "stream_tech_change_tickets": (current.follow_tech_changes, current.TECH_CHANGES),
    "stream_account_totals": (billing.follow_customer_totals, billing.CUSTOMER_TOTALS),
    "stream_daily_billing": (billing.follow_daily_totals, billing.DAILY_TOTALS),
    "stream_ticket_activation_match": (
        events.follow_ticket_matches,
        events.TICKET_MATCHES,
    ),
    "stream_repeat_tickets": (events.follow_ticket_episodes, events.TICKET_DAYS),
    "stream_log_landing": (events.follow_account_log, events.LANDED_LOG),
}
KEYED_STREAMS = [
    name for name, (_, table) in STREAMS.items() if isinstance(table, KeyedTable)
]
STATIC_TABLES = (tables.ACCOUNTS, tables.PORTS)
NUM_FILES = 4


def read_stream_result(config: StreamConfig, table):
    if isinstance(table, KeyedTable):
        return read_table(
            config.spark, config.output, next(iter(table.reports), table.table)
        )
    df = read_appended(config.spark, config.output, table)
    return events.summarize_landed_log(df) if table is events.LANDED_LOG else df


def make_failing_save():
    """Return a `save` that fails once before writing the updates for batch 2 and once after writing batch 3."""
    original_save = DataFrameWriter.save
    attempted_paths = set()

    def failing_save(writer: DataFrameWriter, path: str, *args: str) -> None:
        is_first_attempt = path not in attempted_paths
        attempted_paths.add(path)
        if is_first_attempt and path.endswith("batch=2"):
            raise OSError("made-up crash before writing")
        original_save(writer, path, *args)
        if is_first_attempt and path.endswith("batch=3"):
            raise OSError("made-up crash after writing")

    return failing_save


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    """Run each stream on the first file, then on the rest with injected failures. Return futures of their configs."""
    rows_by_table = EdgeCaseTables(seed=4).rows()
    stream_dirs = {name: tmp_path_factory.mktemp(name) for name in STREAMS}
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")

    def write_source_files(source_dir: str, file_indexes: range) -> set[Path]:
        for table in rows_by_table.keys() - STATIC_TABLES:
            for index in file_indexes:
                add_parquet_file(
                    source_dir, table, rows_by_table[table][index::NUM_FILES]
                )
        return set(Path(source_dir).glob("*/*.parquet"))

    def run_stream(name: str) -> StreamConfig:
        stream_fn, sink_table = STREAMS[name]
        config = StreamConfig(
            session,
            str(stream_dirs[name] / "source"),
            str(stream_dirs[name] / "output"),
            files_per_batch=1,
        )
        for table in STATIC_TABLES:
            add_parquet_file(config.source, table, rows_by_table[table])
        initial_files = write_source_files(config.source, range(1))
        config.start(stream_fn).wait()

        # Corrupt the second set of files so that their micro-batch fails during task execution.
        original_contents = {
            path: path.read_bytes()
            for path in write_source_files(config.source, range(1, 2)) - initial_files
        }
        for path, content in original_contents.items():
            footer_size = int.from_bytes(content[-8:-4], "little") + 8
            path.write_bytes(
                content[:4]
                + b"\xff" * (len(content) - footer_size - 4)
                + content[-footer_size:]
            )
        with pytest.raises(StreamingQueryException, match="FAILED_READ_FILE"):
            config.start(stream_fn).wait()
        for path, content in original_contents.items():
            path.write_bytes(content)

        write_source_files(config.source, range(2, NUM_FILES))
        for failure_point in (
            ("before", "after") if isinstance(sink_table, KeyedTable) else ()
        ):
            with pytest.raises(
                StreamingQueryException, match=f"crash {failure_point} writing"
            ):
                config.start(stream_fn).wait()
        config.start(stream_fn).wait()
        return config

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        patch.setattr(DataFrameWriter, "save", make_failing_save())
        return {name: pool.submit(run_stream, name) for name in STREAMS}


@pytest.mark.parametrize("name", STREAMS)
def test_restarted_stream_matches_batch_result(finished, name):
    config, (_, table) = finished[name].result(), STREAMS[name]
    assert (
        len(list(Path(config.output).glob(f"_checkpoints/{table.name}/commits/[0-9]")))
        == NUM_FILES
    )
    assert_matches_sql(read_stream_result(config, table), load_sql(name), config.source)


@pytest.mark.parametrize("name", KEYED_STREAMS)
def test_update_keys_are_unique_per_batch_and_latest_updates_match_table(
    spark, finished, name
):
    output_dir, (_, keyed_table) = finished[name].result().output, STREAMS[name]
    updates = keyed_table.updates(spark, output_dir)
    assert max(to_multiset(updates, *keyed_table.keys, "batch").values()) == 1
    assert to_multiset(
        get_latest_records(updates, keyed_table.keys, "batch").drop("batch")
    ) == to_multiset(keyed_table.read(spark, output_dir))


def test_late_and_undated_entries_are_quarantined_exactly_once(spark, finished):
    config = finished["stream_daily_billing"].result()
    sql = "FROM billing_ledger WHERE entry_date IS NULL OR recorded_at::DATE - entry_date > 30"
    assert_matches_sql(
        read_table(spark, config.output, billing.QUARANTINED_ENTRIES).drop("reason"),
        sql,
        config.source,
    )


def test_every_distinct_log_row_is_landed_or_quarantined_once(spark, finished):
    config = finished["stream_log_landing"].result()
    landed, rejected = (
        read_table(spark, config.output, table)
        for table in (events.LANDED_LOG, events.REJECTED_LOG)
    )
    stored_rows = to_multiset(landed, *tables.ACCOUNT_LOG.columns) + to_multiset(
        rejected, *tables.ACCOUNT_LOG.columns
    )
    assert stored_rows == to_multiset(
        connect(config.source).sql("SELECT DISTINCT * FROM customer_log").fetchall()
    )


def test_log_backlog_avoids_small_files_and_splits_skewed_month_across_tasks(
    spark, tmp_path
):
    months = [datetime(2020 + n // 12, n % 12 + 1, 1) for n in range(48)]
    rows = [(n, "main", month, "a", "b") for month in months for n in range(500)]
    rows += [
        (1, "main", months[0] + timedelta(seconds=n), "a", "c")
        for n in range(len(rows))
    ]
    add_parquet_file(tmp_path, tables.ACCOUNT_LOG, rows)
    config = StreamConfig(spark, str(tmp_path), str(tmp_path / "output"))
    config.start(events.follow_account_log).wait()
    landed = read_appended(spark, config.output, events.LANDED_LOG)
    assert to_multiset(landed, *tables.ACCOUNT_LOG.columns) == to_multiset(rows)
    assert len(landed.inputFiles()) < 2 * len(months)
    rows_per_task = to_multiset(
        landed.select(
            substring("_metadata.file_name", 1, len("part-00000")).alias("task")
        ),
        "task",
    )
    assert max(rows_per_task.values()) < len(rows) / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


@pytest.mark.parametrize("first", [0, 40], ids=["empty backlog", "odd backlog"])
def test_edge_case_log_rows_are_deduplicated_and_only_backlog_is_repartitioned(
    spark, tmp_path, first
):
    timestamps = [None, datetime(2023, 12, 31, 23, 59), datetime(2024, 1, 1)]
    strings = [None, "", "a", "x" * 100]
    rows = [
        (n, "main", ts, action, value)
        for ts in timestamps
        for n in (1, None)
        for action in strings
        for value in strings
    ]
    rows.append((1, None, timestamps[1], "a", "a"))
    Path(tmp_path, "customer_log.parquet").mkdir()
    config = StreamConfig(spark, str(tmp_path), str(tmp_path / "output"))
    repartition_counts = []
    for batch_rows in (rows[:first] * 2, rows):
        if batch_rows:
            add_parquet_file(tmp_path, tables.ACCOUNT_LOG, batch_rows)
        stream = config.start(events.follow_account_log)
        stream.wait()
        repartition_counts.append(
            stream.queries[0]
            ._jsq.explainInternal(False)
            .count("Exchange shufflepartitionid")
        )
    landed, rejected = (
        read_appended(spark, config.output, table)
        for table in (events.LANDED_LOG, events.REJECTED_LOG)
    )
    valid_rows = to_multiset(row for row in rows if row[0] and row[2])
    assert to_multiset(landed, *tables.ACCOUNT_LOG.columns) == valid_rows
    assert (
        to_multiset(rejected, *tables.ACCOUNT_LOG.columns)
        == to_multiset(rows) - valid_rows
    )
    assert repartition_counts == [bool(first), 0]


def test_late_ticket_merges_two_episodes_in_running_stream(spark, tmp_path):
    Path(tmp_path, "helpdesk_ticket.parquet").mkdir()
    config = StreamConfig(
        spark, str(tmp_path), str(tmp_path / "output"), poll_seconds=1
    )
    stream = config.start(events.follow_ticket_episodes)

    def ingest_and_get_episodes(*days: int):
        add_parquet_file(
            tmp_path,
            tables.TICKETS,
            [(5, "main", None, None, datetime(2024, 1, day)) for day in days],
        )
        stream.queries[0].processAllAvailable()
        episodes = events.repeat_episodes(
            events.TICKET_DAYS.read(spark, config.output)
        ).collect()
        return sorted(
            (row.first_opened.day, row.last_opened.day, row.tickets) for row in episodes
        )

    try:
        assert events.TICKET_DAYS.read(spark, config.output).isEmpty()
        assert ingest_and_get_episodes(1, 2, 9, 10, 17) == [(1, 2, 2), (9, 10, 2)]
        assert ingest_and_get_episodes(2, 5) == [(1, 10, 5)]
    finally:
        stream.stop()


def test_batches_write_only_updated_keys_without_shuffling_accounts_or_adding_scratch_files(
    spark, tmp_path
):
    session = spark.newSession()
    day = date(2023, 1, 1)
    num_batches = 12
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path / "scratch"))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    add_parquet_file(tmp_path, tables.ACCOUNTS, [(n, "main", n) for n in range(50)])
    add_parquet_file(
        tmp_path,
        tables.PORTS,
        [
            {"precinto": "", "codigo_cliente": str(n), "fecha_alta": day}
            for n in range(50)
        ],
    )
    for batch_id in range(num_batches):
        entries = enumerate([*[0] * 500, batch_id + 1])
        add_parquet_file(
            tmp_path,
            tables.LEDGER,
            [
                (1, "main", "bill", account_id, 1, day, Decimal(amount))
                for amount, account_id in entries
            ],
        )
    config = StreamConfig(
        session, str(tmp_path), str(tmp_path / "output"), files_per_batch=1
    )
    stream = config.start(billing.follow_customer_totals)
    initial_scratch_paths = set(tmp_path.glob("scratch/**/*"))
    stream.wait()
    assert set(tmp_path.glob("scratch/**/*")) == initial_scratch_paths
    assert to_multiset(
        billing.CUSTOMER_TOTALS.updates(spark, config.output), "batch"
    ) == dict.fromkeys(range(num_batches), 2)
    assert to_multiset(
        billing.CUSTOMER_TOTALS.read(spark, config.output), "entries"
    ) == {500 * num_batches: 1, 1: num_batches}
    plan = stream.queries[0]._jsq.explainInternal(False)
    assert (
        "StateStoreSave" in plan
        and "Bucketed: true" in plan
        and "xxhash64(customer_id" in plan
    )
    assert plan.count("Exchange hashpartitioning(customer_id") == 1


def test_batch_files_are_read_once_per_output_table(spark, small_data, tmp_path):
    stream = StreamConfig(spark, small_data, str(tmp_path)).start(
        billing.follow_daily_totals
    )
    stream.wait()
    num_entries = read_table(spark, small_data, tables.LEDGER).count()
    assert [query.lastProgress.numInputRows for query in stream.queries] == [
        num_entries
    ] * 2


def test_stream_raises_when_output_exists_without_checkpoint(
    spark, small_data, tmp_path
):
    Path(tmp_path, "tech_changes_updates", "batch=3").mkdir(parents=True)
    with pytest.raises(SourceError, match="cannot tell what is new"):
        StreamConfig(spark, small_data, str(tmp_path)).start(
            current.follow_tech_changes
        )
