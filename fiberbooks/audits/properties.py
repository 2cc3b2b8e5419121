"""Diagnose missing or ambiguous attributes in work descriptions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    exists,
    inline,
    isnotnull,
    lit,
    lower,
    struct,
    transform,
    translate,
    when,
)

from fiberbooks.functions.text import equals_ignoring_case
from fiberbooks.operators.merge import get_latest_records
from fiberbooks.works import records
from fiberbooks.works.descriptions import PROPERTY_COLUMNS, is_usable

# Map accented vowels to ASCII. The trailing space and colon have no replacement, so `translate` removes them.
_TYPED, _PLAIN = "áéíóú :", "aeiou"


def audit_properties(exports: DataFrame) -> DataFrame:
    """Return a `finding` for each attribute of each finished work, using the latest export that shows it finished.

    Usable properties with the attribute's label yield either several distinct values (`conflict`; the description uses
    `chosen_value`) or exactly one (`ok`). Otherwise, a usable property has a `near_label` that differs only by accents,
    spaces or colons (`mislabelled`), or the label has no value (`no_value`), appears only on a separator or an
    untyped property (`unusable_type`), or is missing (`absent`).
    """
    finished_works = records.filter_finished_records(exports).select(
        "id", "exported_on", "properties"
    )
    evidence = array(
        *(
            _build_attribute_evidence(attribute, *spec)
            for attribute, spec in PROPERTY_COLUMNS.items()
        )
    )
    attributes = get_latest_records(finished_works, ["id"], "exported_on").select(
        "id", "exported_on", inline(evidence)
    )
    distinct_count = coalesce(array_size("values"), lit(0)).cast("bigint")
    finding = (
        when(distinct_count > 1, "conflict")
        .when(distinct_count == 1, "ok")
        .when(isnotnull("near_label"), "mislabelled")
        .when(col("usable"), "no_value")
        .when(col("labelled"), "unusable_type")
        .otherwise("absent")
    )
    return attributes.select(
        records.card_id(),
        "attribute",
        "exported_on",
        finding.alias("finding"),
        distinct_count.alias("distinct_values"),
        array_max("values").alias("chosen_value"),
        "near_label",
    )


def _build_attribute_evidence(
    attribute: str, label: str, extract_value: Callable[[Column], Column]
) -> Column:
    def has_label(prop: Column) -> Column:
        return equals_ignoring_case(prop["prop_label"], label)

    def has_near_label(prop: Column) -> Column:
        return (
            is_usable(prop)
            & ~has_label(prop)
            & (_normalize_label(prop["prop_label"]) == _normalize_label(lit(label)))
        )

    usable_props = F.filter(
        "properties", lambda prop: has_label(prop) & is_usable(prop)
    )
    return struct(
        lit(attribute).alias("attribute"),
        array_distinct(array_compact(transform(usable_props, extract_value))).alias(
            "values"
        ),
        array_min(F.filter("properties", has_near_label)["prop_label"]).alias(
            "near_label"
        ),
        (array_size(usable_props) > 0).alias("usable"),
        exists("properties", has_label).alias("labelled"),
    )


def _normalize_label(label: Column) -> Column:
    return translate(lower(label), _TYPED, _PLAIN)
