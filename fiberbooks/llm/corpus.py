"""Column expressions and DataFrame helpers shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    floor,
    get,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    regexp_count,
    sequence,
    sha2,
    shiftrightunsigned,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from fiberbooks.operators.joins import lookup_join
from fiberbooks.operators.skew import find_hot_keys

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\f\r"
_UNIFORM_BITS = 53


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return the column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def valid_utf8_text() -> Column:
    """Return the full text with invalid UTF-8 sequences replaced so that Python can decode it."""
    return make_valid_utf8(text_or_empty())


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return regexp_count(text, lit(WORD)).cast("bigint")


def text_digest(text: Column) -> Column:
    """Return the text's SHA-256 hash truncated to 16 bytes, enough to make collisions negligible in any corpus."""
    return unhex(substring(sha2(text, 256), 1, 32))


def deterministic_uniform(*cols: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is stable across reruns and retries."""
    return shiftrightunsigned(xxhash64(*cols), 64 - _UNIFORM_BITS) / float(
        2**_UNIFORM_BITS
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `body`, avoiding per-element evaluation inside array functions."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array in a logarithmic number of passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        offset = F.pow(2, exponent).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= offset, combine(get(acc, i - offset), x)).otherwise(
                x
            ),
        )

    def scan_array(array: Column) -> Column:
        max_exponent = floor(log2(greatest(F.size(array), lit(1))))
        return aggregate(sequence(lit(0), max_exponent), array, scan_step)

    return let(values, scan_array)


def bounded_sample(df: DataFrame, size: int, *key_cols: str) -> DataFrame:
    """Return a deterministic sample of at most `size` rows, selected by a hash of `key_cols`.

    A pre-filter keeps about twice that many rows before the sort, regardless of the number of input tasks.
    """
    sample_key = deterministic_uniform(lit("sample"), *key_cols)
    return (
        df.filter(sample_key < 2 * size / max(df.count(), 1))
        .orderBy(sample_key)
        .limit(size)
    )


def join_rows(
    df: DataFrame, key: Column, lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table with one row per `key`, nesting the input columns in the `row` struct.

    Nesting prevents column name collisions; `unpack_rows` restores the columns. The join key includes `doc_id`,
    so the texts are rescanned for hot keys only if `doc_id` itself is skewed.
    """
    keyed = df.select(struct("*").alias("row"), key.alias("key"))
    return lookup_join(
        keyed,
        lookup,
        ["key"],
        how,
        skewed_like=keyed if find_hot_keys(df, ["doc_id"]) else keyed.limit(0),
    )


def unpack_rows(joined: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `row` struct from `join_rows`, adding or replacing the given columns."""
    row = col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return joined.select(row.alias("row")).select("row.*")


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct expression as columns, evaluating it once."""
    packed = df.select(struct("*").alias("row"), struct_col.alias("result"))
    return unpack_rows(
        packed,
        **{
            name: col("result")[name] for name in packed.schema["result"].dataType.names
        },
    )
