"""Integrity checks for source rows that the monthly run's joins would drop or duplicate."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_json

from fiberbooks.functions.text import is_digits
from fiberbooks.operators.joins import exclude_keys, lookup_join
from fiberbooks.operators.merge import union_all
from fiberbooks.operators.skew import fits_broadcast
from fiberbooks.sources.scratch import materialize
from fiberbooks.sources.tables import (
    ACCOUNT_KEY,
    ACCOUNT_LOG,
    ACCOUNTS,
    CONTRACTS,
    CUSTOMER_KEY,
    DEVICE_PORTS,
    DEVICES,
    LEDGER,
    REGISTRATIONS,
    TICKETS,
    Table,
)

AUDITED_TABLES = (
    DEVICES,
    DEVICE_PORTS,
    REGISTRATIONS,
    ACCOUNTS,
    CONTRACTS,
    LEDGER,
    ACCOUNT_LOG,
    TICKETS,
)


@dataclass(frozen=True)
class IntegrityCheck:
    """The input rows of a check and the subset that fails it."""

    examined: DataFrame
    failing: DataFrame


def build_integrity_checks(
    sources: Mapping[Table, DataFrame],
) -> dict[str, IntegrityCheck]:
    """Return the checks by name: six foreign key checks, one format check and two uniqueness checks."""
    devices = sources[DEVICES]
    ports = sources[DEVICE_PORTS]
    accounts = sources[ACCOUNTS]
    account_ids = accounts.select(ACCOUNT_KEY)
    return {
        "port_device": _check_foreign_key(
            ports, devices.select(col("id").alias("dispositivo_id"))
        ),
        "reservation_port": _check_foreign_key(
            sources[REGISTRATIONS],
            ports.select(col("id").alias("external_connector_id")),
        ),
        "contract_account": _check_foreign_key(sources[CONTRACTS], account_ids),
        "ledger_account": _check_foreign_key(sources[LEDGER], account_ids),
        "log_account": _check_foreign_key(sources[ACCOUNT_LOG], account_ids),
        "ticket_account": _check_foreign_key(
            sources[TICKETS],
            accounts.select("tenant", col("code").alias("codigo_cliente")),
        ),
        "port_code": IntegrityCheck(ports, ports.filter(~is_digits("codigo_cliente"))),
        "shared_label": _check_unique_key(devices, ["etiqueta"]),
        "shared_code": _check_unique_key(accounts, CUSTOMER_KEY),
    }


def union_failing_rows(checks: Mapping[str, IntegrityCheck]) -> DataFrame:
    """Union the failing rows of all checks, serializing each full row as JSON in `source_row`."""
    row_json = to_json(struct("*"), {"ignoreNullFields": "false"}).alias("source_row")
    return union_all(
        [
            check.failing.select(lit(name).alias("check_name"), row_json)
            for name, check in checks.items()
        ]
    )


def _check_foreign_key(df: DataFrame, parent_keys: DataFrame) -> IntegrityCheck:
    """Flag rows whose foreign key is null or missing from `parent_keys`, whose columns define the key."""
    keys = parent_keys.columns
    if fits_broadcast(parent_keys):
        return IntegrityCheck(df, exclude_keys(df, parent_keys, keys))
    # Orphan keys are rare, so find them among the distinct keys first to avoid shuffling the full rows.
    key_struct = struct(*keys).alias("_key")
    orphan_keys = materialize(
        df.select(keys)
        .distinct()
        .join(parent_keys.distinct(), keys, "left_anti")
        .select(key_struct)
    )
    return IntegrityCheck(
        df,
        lookup_join(
            df.select("*", key_struct), orphan_keys, ["_key"], "left_semi"
        ).select(df.columns),
    )


def _check_unique_key(df: DataFrame, keys: Sequence[str]) -> IntegrityCheck:
    """Flag rows with a duplicate non-null key."""
    duplicate_keys = df.groupBy(*keys).count().filter(col("count") > 1).select(*keys)
    return IntegrityCheck(
        df, lookup_join(df, duplicate_keys, keys, "left_semi").select(df.columns)
    )
