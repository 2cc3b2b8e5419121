"""Queries on construction works, run against a directory of source extracts."""

from pyspark.sql import DataFrame, SparkSession

from fiberbooks.sources.store import read_table
from fiberbooks.sources.tables import DESCRIPTIONS, TASK_EXPORTS
from fiberbooks.works import descriptions, proximity, records, relations


def task_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ID of every exported task as a string."""
    return records.task_ids(read_table(spark, data_dir, TASK_EXPORTS))


def sample_root_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three root tasks of the latest export, with name and stage."""
    return records.preview_root_tasks(read_table(spark, data_dir, TASK_EXPORTS))


def finished_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the finished works in each export."""
    finished = records.filter_finished_records(
        read_table(spark, data_dir, TASK_EXPORTS)
    )
    return finished.select("exported_on", records.card_id(), "task_name").distinct()


def new_finished_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each export, list the finished works not described in an earlier export."""
    return descriptions.find_new_works_per_export(
        descriptions.extract_finished_versions(
            read_table(spark, data_dir, TASK_EXPORTS)
        )
    )


def pivot_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot task properties into description columns for each finished work and export."""
    versions = descriptions.extract_finished_versions(
        read_table(spark, data_dir, TASK_EXPORTS)
    )
    return (
        versions.filter("described")
        .select(*DESCRIPTIONS.columns, "exported_on")
        .distinct()
    )


def work_stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count work stage transitions between consecutive exports."""
    return records.count_stage_transitions(read_table(spark, data_dir, TASK_EXPORTS))


def task_root_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each task in the latest export to its root work."""
    return relations.resolve_root_works(read_table(spark, data_dir, TASK_EXPORTS))


def work_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group works that share access points, so that their costs and revenue can be evaluated together."""
    return relations.find_overlap_groups(
        descriptions.build_descriptions(read_table(spark, data_dir, TASK_EXPORTS))
    )


def nearby_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of finished works within 500 metres of each other."""
    return proximity.find_nearby_pairs(
        descriptions.build_descriptions(read_table(spark, data_dir, TASK_EXPORTS))
    )
