"""USD exchange rate queries over a folder of extracts."""

from pyspark.sql import DataFrame, SparkSession

from fiberbooks.rates import gaps
from fiberbooks.sources.store import read_table, read_tables
from fiberbooks.sources.tables import LEDGER, RATE_RESPONSES


def fx_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges without a valid quote, and the ledger amounts that were converted at a stale rate."""
    return gaps.find_quote_gaps(*read_tables(spark, data_dir, RATE_RESPONSES, LEDGER))
