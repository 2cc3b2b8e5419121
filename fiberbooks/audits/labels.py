"""Audit access point labels that are listed in works but have no exact match in the inventory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, struct, upper, when

from fiberbooks.functions.billing import zero_if_null
from fiberbooks.functions.ports import nap_key
from fiberbooks.functions.text import remove_chars
from fiberbooks.network.inventory import get_access_points, get_labelled_devices
from fiberbooks.operators.joins import lookup_join
from fiberbooks.operators.spelling import join_within_one_edit
from fiberbooks.sources.scratch import materialize
from fiberbooks.works.descriptions import explode_naps

_IGNORED_CHARACTERS = ". \t\r\n"


def audit_labels(descriptions: DataFrame, devices: DataFrame) -> DataFrame:
    """Return a `finding` per work and label, with the number of `works` and `devices` that share the label.

    Findings are `ambiguous` (matches several access points), `dotted` (matches one, but not once dots are removed),
    `ok`, `wrong_type` (matches only other device types), `extra_dots` (matches once dots are removed) and `unknown`.
    """
    work_labels = materialize(explode_naps(descriptions))
    known_labels = (
        get_labelled_devices(devices)
        .groupBy("nap")
        .agg(count_if("is_nap").alias("matches"))
    )
    nap_labels = known_labels.filter((col("matches") > 0) & (col("nap") != "")).select(
        col("nap").alias("dotless")
    )
    match_count = col("matches")
    finding = (
        when(match_count > 1, "ambiguous")
        .when((match_count == 1) & col("nap").contains("."), "dotted")
        .when(match_count == 1, "ok")
        .when(match_count == 0, "wrong_type")
        .when(isnotnull("dotless"), "extra_dots")
        .otherwise("unknown")
    )
    label_findings = (
        work_labels.groupBy("nap")
        .agg(count("*").alias("works"))
        .join(known_labels, "nap", "left")
        .join(nap_labels, nap_key() == col("dotless"), "left")
        .select(
            "nap",
            "works",
            zero_if_null(match_count).alias("devices"),
            finding.alias("finding"),
        )
    )
    return lookup_join(work_labels, label_findings, ["nap"]).select(
        "card_id", *label_findings.columns
    )


def suggest_labels(descriptions: DataFrame, devices: DataFrame) -> DataFrame:
    """Suggest the closest access point within one edit of each unknown label, ignoring case, dots and whitespace."""
    nap_labels = get_access_points(devices).select("nap").distinct()
    normalized_label = upper(remove_chars("nap", _IGNORED_CHARACTERS))
    work_labels = explode_naps(descriptions).select("nap").distinct()
    unmatched = materialize(
        work_labels.join(nap_labels, "nap", "left_anti").withColumn(
            "typed", normalized_label
        )
    )
    candidates = (
        nap_labels.groupBy(normalized_label.alias("meant"))
        .agg(F.min("nap").alias("suggestion"), count("*").alias("labels"))
        .filter(col("meant") != "")
    )
    unmatched_keys = unmatched.select("typed").filter(col("typed") != "").distinct()
    best_matches = (
        join_within_one_edit(unmatched_keys, "typed", candidates, "meant")
        .groupBy("typed")
        .agg(
            F.min(struct("edits", "suggestion")).alias("best"),
            F.sum("labels").alias("candidates"),
        )
    )
    suggestions = lookup_join(unmatched, best_matches, ["typed"], "left")
    return suggestions.select(
        "nap",
        "best.suggestion",
        "best.edits",
        zero_if_null("candidates").alias("candidates"),
    )
