"""Map ports to customers and customers to their billing accounts.

A customer is identified by a tenant and a numeric code. Any number of billing accounts may share one code.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    get,
    inline,
    isnotnull,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from fiberbooks.functions.ports import port_code, port_tenant
from fiberbooks.functions.text import is_digits
from fiberbooks.operators.joins import lookup_join
from fiberbooks.sources.tables import ACCOUNT_KEY, CUSTOMER_KEY

CATEGORY_ID = "customer_category_id"


def get_customer_ports(ports: DataFrame, *columns: str) -> DataFrame:
    """Return `tenant`, `code` and the given columns of the ports that have a seal and a numeric code."""
    return ports.select(
        port_code().alias("code"), port_tenant().alias("tenant"), *columns
    ).dropna(subset=CUSTOMER_KEY)


def get_tenant_customers(ports: DataFrame) -> DataFrame:
    """Return the distinct customers assigned to the ports."""
    return get_customer_ports(ports).distinct()


def get_raw_codes(ports: DataFrame) -> DataFrame:
    """Return each tenant's raw all-digit codes with the parsed numeric `code`, which is null on 64-bit overflow."""
    valid_ports = ports.filter(is_digits("codigo_cliente") & isnotnull("precinto"))
    return valid_ports.select(
        port_tenant().alias("tenant"), "codigo_cliente", port_code().alias("code")
    ).distinct()


def has_customers(ports: DataFrame, tenant: str) -> bool:
    """Return whether any of the tenant's ports has an all-digit code, even one too long to match an account."""
    return not ports.filter(
        (port_tenant() == tenant) & is_digits("codigo_cliente")
    ).isEmpty()


def get_account_codes(accounts: DataFrame) -> DataFrame:
    """Return `tenant`, `customer_id` and `code` for accounts with a non-null code."""
    return accounts.select(*ACCOUNT_KEY, "code").filter(isnotnull("code"))


def join_customer_accounts(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Join `customers` to accounts on the customer key, producing one row per matching account."""
    return lookup_join(get_account_codes(accounts), customers, CUSTOMER_KEY)


def with_distinct_categories(accounts: DataFrame) -> DataFrame:
    """Deduplicate each account's `categories` by ID (including null), keeping the maximum name and latest timestamp.

    Arrays with multiple elements are sorted descending twice: by ID and name, and by ID and timestamp. Each ID's group
    starts at the same index in both arrays, so the elements at that index hold both maxima. This avoids a shuffle.
    """

    def sort_descending(field: str) -> Column:
        pairs = transform(
            array_compact("categories"),
            lambda c: struct(c[CATEGORY_ID].alias(CATEGORY_ID), c[field].alias(field)),
        )
        return when(size("categories") > 1, sort_array(pairs, asc=False))

    def merge_if_first_in_group(category: Column, index: Column) -> Column:
        is_duplicate = (index > 0) & get("_by_name", index - 1)[CATEGORY_ID].eqNullSafe(
            category[CATEGORY_ID]
        )
        return when(
            ~is_duplicate,
            category.withField("date_updated", get("_by_time", index)["date_updated"]),
        )

    sorted_arrays = struct(
        sort_descending("category_name").alias("_by_name"),
        sort_descending("date_updated").alias("_by_time"),
    )
    return (
        # The `inline` generator prevents the optimizer from re-sorting the arrays for every element.
        accounts.select("*", inline(array(sorted_arrays)))
        .withColumn(
            "categories",
            array_compact(
                coalesce(transform("_by_name", merge_if_first_in_group), "categories")
            ),
        )
        .select(accounts.columns)
    )


def explode_account_categories(accounts: DataFrame) -> DataFrame:
    """Return one row per account and category. `is_current` marks the latest, with ties broken by the highest ID."""
    categories_with_id = F.filter(
        "categories", lambda category: category[CATEGORY_ID].isNotNull()
    )
    sort_keys = transform(
        "categories",
        lambda c: struct(c["date_updated"].alias("at"), c[CATEGORY_ID].alias("id")),
    )
    return (
        with_distinct_categories(
            accounts.select(*ACCOUNT_KEY, categories_with_id.alias("categories"))
        )
        .withColumn("current_id", array_max(sort_keys)["id"])
        .select("tenant", "customer_id", inline("categories"), "current_id")
        .withColumn("is_current", col(CATEGORY_ID) == col("current_id"))
        .drop("current_id")
    )
