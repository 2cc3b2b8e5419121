"""Matching manually entered values using the source database's collation.

The project tool and the wholesale register run on MySQL, whose usual collations are accent- and case-insensitive, so
`cotizacion` matches `cotización` there. The jobs are only case-insensitive. Given a Spark collation name, values
that match a known label or state under it are normalised to the canonical spelling, so later steps need no changes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, collate, transform, when

from fiberbooks import rules
from fiberbooks.sources.tables import REGISTRATIONS, TASK_EXPORTS, Table

# Matches the MySQL 8 default. Older versions also ignore trailing spaces; use `UNICODE_CI_AI_RTRIM` for those.
ACCENT_INSENSITIVE = "UNICODE_CI_AI"


def normalise_spelling(table: Table, df: DataFrame, collation: str | None) -> DataFrame:
    """Normalise an extract's known labels and states to their canonical spelling. A no-op without a collation."""

    def normalise_value(text: Column, known_values: Sequence[str]) -> Column:
        return coalesce(
            *(when(collate(text, collation) == value, value) for value in known_values),
            text
        )

    def normalise_property(prop: Column) -> Column:
        relabelled = prop.withField(
            "prop_label", normalise_value(prop["prop_label"], rules.PROPERTY_LABELS)
        )
        return relabelled.withField(
            "prop_type",
            normalise_value(prop["prop_type"], [rules.SEPARATOR_PROPERTY_TYPE]),
        )

    if collation and table is TASK_EXPORTS:
        return df.withColumn("properties", transform("properties", normalise_property))
    if collation and table is REGISTRATIONS:
        return df.withColumn(
            "estado", normalise_value(col("estado"), [rules.INSTALLED_STATE])
        )
    return df
