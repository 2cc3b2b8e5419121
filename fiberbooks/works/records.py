"""Parse raw task export records. A root task is a construction work; its stage indicates whether it is finished."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lag, lit, when

from fiberbooks import rules
from fiberbooks.functions.payloads import (
    json_element,
    json_integer,
    json_is_false,
    json_string,
    with_json_object,
)
from fiberbooks.functions.text import as_text, upper_stripped

OK = "ok"
MISSING = "missing"
MALFORMED = "malformed"
NO_STAGE = "(none)"
NEW_WORK = "(new)"


def parse_records(exports: DataFrame) -> DataFrame:
    """Parse each JSON payload into a status (`verdict`) and typed columns, which are null unless the status is `ok`.

    A relation field in a record is either `false` or an `[id, name]` pair.
    """
    is_parsed = isnotnull("record")
    return with_json_object(
        exports, "record", "payload", ["name", "parent_id", "stage_id"]
    ).select(
        *exports.columns,
        when(is_parsed, OK)
        .when(isnull("payload"), MISSING)
        .otherwise(MALFORMED)
        .alias("verdict"),
        json_string("record.name").alias("record_name"),
        when(is_parsed, json_is_false("record.parent_id")).alias("is_root"),
        json_integer(json_element("record.parent_id", 0)).alias("parent_id"),
        json_integer(json_element("record.stage_id", 0)).alias("stage_id"),
        json_string(json_element("record.stage_id", 1)).alias("stage_name"),
    )


def card_id() -> Column:
    """Return the task id as a string, the key that identifies a work in the output tables."""
    return as_text("id").alias("card_id")


def task_ids(exports: DataFrame) -> DataFrame:
    """Return the distinct `card_id` values of all tasks across all exports."""
    return exports.select("id").distinct().select(card_id())


def filter_finished_records(exports: DataFrame) -> DataFrame:
    """Return the parsed export rows for root tasks in the finished stage."""
    return parse_records(exports).filter(
        col("is_root") & (upper_stripped("stage_name") == rules.FINISHED_STAGE)
    )


def filter_latest_export(exports: DataFrame) -> DataFrame:
    """Return the rows of the most recent export."""
    return exports.filter(
        col("exported_on") == exports.select(F.max("exported_on")).scalar()
    )


def preview_root_tasks(exports: DataFrame, count: int = 3) -> DataFrame:
    """Return the latest export's root tasks with the smallest ids, as a sanity check that the export parses."""
    root_tasks = parse_records(filter_latest_export(exports)).filter("is_root")
    return (
        root_tasks.select("id", "record_name", "stage_name")
        .distinct()
        .orderBy("id")
        .limit(count)
    )


def count_stage_transitions(exports: DataFrame) -> DataFrame:
    """Count works by export date and stage transition, relative to the previous export that contains each work."""
    stage = coalesce(upper_stripped("stage_name"), lit(NO_STAGE))
    stages = (
        parse_records(exports)
        .filter("is_root")
        .select("id", "exported_on", stage.alias("to_stage"))
        .distinct()
    )
    previous_stage = lag("to_stage", default=NEW_WORK).over(
        Window.partitionBy("id").orderBy("exported_on")
    )
    transitions = stages.withColumn("from_stage", previous_stage)
    return transitions.groupBy("exported_on", "from_stage", "to_stage").agg(
        F.count("*").alias("works")
    )
