"""Stream-static join against a table of accounts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from fiberbooks.operators.skew import find_hot_keys, fits_broadcast
from fiberbooks.sources.buckets import SALT_COLUMN, materialize_in_buckets
from fiberbooks.sources.scratch import materialize
from fiberbooks.sources.tables import ACCOUNT_KEY


def join_accounts(
    stream_df: DataFrame, accounts_df: DataFrame, sample_df: DataFrame
) -> DataFrame:
    """Inner-join a stream to a static table with one row per account, materialized once per run.

    A table too large to broadcast is bucketed, so each micro-batch shuffles only the streaming side. Hot keys are
    detected in the static `sample_df` and salted to spread their rows across several tasks.
    """
    static_df = materialize(accounts_df)
    if fits_broadcast(static_df):
        return stream_df.join(broadcast(static_df), ACCOUNT_KEY)
    hot_keys = find_hot_keys(sample_df, ACCOUNT_KEY)
    join_keys = [*ACCOUNT_KEY, SALT_COLUMN]
    return (
        hot_keys.spread(stream_df, SALT_COLUMN)
        .join(
            materialize_in_buckets(hot_keys.copied(static_df, SALT_COLUMN), join_keys),
            join_keys,
        )
        .drop(SALT_COLUMN)
    )
