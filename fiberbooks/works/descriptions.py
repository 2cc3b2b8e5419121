"""Cards and descriptions of finished works.

Loading exports sequentially is equivalent to two rules: a card comes from the earliest export in which the work is
finished, and its description from the latest export that has one. All exports can therefore be loaded in a single pass.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    exists,
    explode,
    lit,
    lower,
    min_by,
    transform,
    when,
    zip_with,
)

from fiberbooks import rules
from fiberbooks.functions.ports import nap_labels
from fiberbooks.functions.text import as_text, equals_ignoring_case
from fiberbooks.operators.merge import insert_missing, get_latest_records, upsert
from fiberbooks.sources.tables import DESCRIPTIONS
from fiberbooks.works import records

# Maps each description column to its source property label and a function that extracts the value as a string.
PROPERTY_COLUMNS = {
    "tipo_obra": (
        rules.WORK_TYPE_LABEL,
        lambda p: coalesce(p["selection_label"], p["value_text"]),
    ),
    "geo": (rules.COORDINATES_LABEL, lambda p: p["value_text"]),
    "posteo": (rules.PERMIT_LABEL, lambda p: as_text(p["value_boolean"].cast("int"))),
    "fecha_presupuesto": (rules.QUOTE_DATE_LABEL, lambda p: as_text(p["value_date"])),
    "valor_presupuesto": (rules.BUDGET_LABEL, lambda p: as_text(p["value_number"])),
    "naps": (rules.NAP_LIST_LABEL, lambda p: p["value_text"]),
}
# Columns that reports still expect, although the project management tool has no property for them.
_NULL_COLUMNS = ("cantidad", "solicitado_por")


def extract_finished_versions(exports: DataFrame) -> DataFrame:
    """Convert each export row of a finished work to a description, with `exported_on` and `described` columns.

    `described` is true if the row has a usable property. Duplicate labels resolve to the maximum value,
    compared as strings. Export rows are not deduplicated.
    """
    labels = transform(
        "properties", lambda prop: when(is_usable(prop), lower(prop["prop_label"]))
    )
    finished = records.filter_finished_records(exports).withColumn(
        "usable_labels", labels
    )
    return finished.select(
        "exported_on",
        records.card_id(),
        col("task_name").alias("nombre_obra"),
        exists("properties", is_usable).eqNullSafe(True).alias("described"),
        *(
            _max_property_value(label, extractor).alias(column)
            for column, (label, extractor) in PROPERTY_COLUMNS.items()
        ),
        *(as_text(lit(None)).alias(column) for column in _NULL_COLUMNS),
    )


def get_latest_descriptions(versions: DataFrame) -> DataFrame:
    """Return the latest description of each work, with all columns taken from the same export."""
    return get_latest_records(
        versions.filter("described"), ["card_id"], "exported_on"
    ).select(DESCRIPTIONS.columns)


def build_descriptions(exports: DataFrame) -> DataFrame:
    """Build the description table from scratch using all exports."""
    return get_latest_descriptions(extract_finished_versions(exports))


def upsert_descriptions(
    existing_descriptions: DataFrame, versions: DataFrame
) -> DataFrame:
    """Upsert the latest descriptions. A reopened or deleted work keeps its last description."""
    return upsert(existing_descriptions, get_latest_descriptions(versions), ["card_id"])


def build_cards(versions: DataFrame) -> DataFrame:
    """Return one card per work, using its name from the earliest export in which it is finished."""
    earliest_names = versions.groupBy("card_id").agg(
        min_by("nombre_obra", "exported_on").alias("card_name")
    )
    return earliest_names.select(
        col("card_id").alias("list_id"),
        "card_id",
        lit(rules.FINISHED_LIST_NAME).alias("list_name"),
        "card_name",
    )


def insert_new_cards(existing_cards: DataFrame, versions: DataFrame) -> DataFrame:
    """Insert a card for each finished work that has none. Existing cards are never renamed or deleted."""
    return insert_missing(existing_cards, build_cards(versions), ["card_id"])


def get_distinct_card_ids(descriptions: DataFrame) -> DataFrame:
    """Return the distinct `card_id` values in a table of descriptions."""
    return descriptions.select("card_id").distinct()


def find_new_works(versions: DataFrame, existing_descriptions: DataFrame) -> DataFrame:
    """Return the `card_id` of each finished work that has no existing description."""
    return get_distinct_card_ids(versions).join(
        get_distinct_card_ids(existing_descriptions), "card_id", "left_anti"
    )


def find_new_works_per_export(versions: DataFrame) -> DataFrame:
    """For each export, return the finished works not described in an earlier export, with their `described` flag."""
    export_works = versions.select("exported_on", "card_id", "described").distinct()
    first_described_on = F.min(when(col("described"), col("exported_on"))).over(
        Window.partitionBy("card_id")
    )
    is_new = col("exported_on") <= coalesce(first_described_on, "exported_on")
    return export_works.withColumn("is_new", is_new).filter("is_new").drop("is_new")


def explode_naps(descriptions: DataFrame, *columns: str) -> DataFrame:
    """Explode each work into one row per distinct access point label (`nap`), keeping the given columns."""
    return descriptions.select("card_id", *columns, explode(nap_labels()).alias("nap"))


def is_usable(prop: Column) -> Column:
    """True if the property has a type and is not a separator; never true for a null property."""
    return ~equals_ignoring_case(prop["prop_type"], rules.SEPARATOR_PROPERTY_TYPE)


def _max_property_value(label: str, extractor: Callable[[Column], Column]) -> Column:
    def extract_if_matching(prop: Column, prop_label: Column) -> Column:
        return when(prop_label == label.lower(), extractor(prop))

    return array_max(zip_with("properties", "usable_labels", extract_if_matching))
