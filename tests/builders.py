"""Helpers for building small test tables from Python rows. Omitted columns default to null."""

import json
import uuid
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fiberbooks import rules
from fiberbooks.sources.tables import Table

RUN_DATE = date(2024, 1, 28)


def make_arrow_table(schema: Table | str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema if isinstance(schema, str) else schema.ddl)
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(schema: Table | str, *rows: Mapping | tuple) -> DataFrame:
    """Create a DataFrame from rows given as mappings or positional tuples."""
    ddl = schema if isinstance(schema, str) else schema.ddl
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows), ddl)


def add_parquet_file(
    data_dir: Path | str, table: Table, rows: Iterable[Mapping | tuple]
) -> None:
    """Atomically add a Parquet file to a table in `data_dir`, so a running stream never reads a partial file."""
    table_dir = Path(data_dir, f"{table.name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    filename = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(table, rows), table_dir / f".{filename}")
    (table_dir / f".{filename}").rename(table_dir / filename)


def to_multiset(rows: DataFrame | Iterable, *columns: str) -> Counter:
    """Return rows as a multiset of tuples, or of values if a single column is specified."""
    if not isinstance(rows, DataFrame):
        return Counter(rows)
    collected = rows.select(*columns or rows.columns).collect()
    return Counter(row[0] if len(columns) == 1 else tuple(row) for row in collected)


def to_dict(df: DataFrame, key_column: str, *value_columns: str) -> dict:
    """Map each key to its value, or to a tuple if there are several value columns. Keys must be unique."""
    collected = df.select(key_column, *value_columns).collect()
    assert len({row[0] for row in collected}) == len(collected)
    return {
        row[0]: row[1] if len(value_columns) == 1 else tuple(row[1:])
        for row in collected
    }


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def make_property(label: str, prop_type: str | None = "char", **values: object) -> dict:
    return {"prop_label": label, "prop_type": prop_type, **values}


def task(
    task_id: int,
    *properties: dict,
    exported_on: date = RUN_DATE,
    name: str | None = "Work",
    parent: object = False,
    stage: object = (9, rules.FINISHED_STAGE),
    naps: str | None = None,
) -> dict:
    """Build a task export row. Defaults to a root task in the finished stage."""
    nap_properties = (
        [] if naps is None else [make_property(rules.NAP_LIST_LABEL, value_text=naps)]
    )
    return {
        "id": task_id,
        "exported_on": exported_on,
        "task_name": name,
        "payload": json.dumps(
            {"id": task_id, "name": name, "parent_id": parent, "stage_id": stage}
        ),
        "properties": [*properties, *nap_properties],
    }
