"""Backfill the tenant column for legacy contract history that was stored without one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    get,
    lit,
    size,
    struct,
    when,
)

from fiberbooks.customers.accounts import get_account_codes
from fiberbooks.functions.ports import port_tenant
from fiberbooks.functions.text import as_text, normalize_digits
from fiberbooks.operators.joins import lookup_join
from fiberbooks.sources.tables import ACCOUNT_KEY, HISTORY

# Rules for matching a row to a tenant, in priority order.
TENANT_MATCH_RULES = ("by_account", "by_contract", "by_seal")


def assign_tenants(
    legacy: DataFrame, ports: DataFrame, accounts: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Return every row with a `tenant` and an `outcome` naming the first rule that matches exactly one tenant.

    The rules look for tenants that have an account with the row's code, such an account with a contract matching
    the row's start date, or a sealed port with that code. Codes are compared as numbers of any length. If no rule
    has a unique match, the tenant is null and the outcome is `ambiguous`, or `unknown` if nothing matches at all.
    """
    normalized_code = normalize_digits("codigo_cliente").alias("number")
    account_codes = get_account_codes(accounts).select(
        *ACCOUNT_KEY, as_text("code").alias("number")
    )
    contract_starts = (
        contracts.select(*ACCOUNT_KEY, col("from_date").alias("inicio_contrato"))
        .distinct()
        .join(account_codes, ACCOUNT_KEY)
    )
    tenants_by_seal = _aggregate_candidate_tenants(
        ports.select(normalized_code, port_tenant().alias("tenant")),
        ["number"],
        "by_seal",
    )
    tenants_by_code = _aggregate_candidate_tenants(
        account_codes, ["number"], "by_account"
    ).join(tenants_by_seal, "number", "full")
    keyed_legacy = legacy.select("*", normalized_code)
    contract_key = ["number", "inicio_contrato"]
    joined = lookup_join(keyed_legacy, tenants_by_code, ["number"], "left")
    joined = lookup_join(
        joined,
        _aggregate_candidate_tenants(contract_starts, contract_key, "by_contract"),
        contract_key,
        "left",
        skewed_like=keyed_legacy,
    )
    first_match = coalesce(*map(_unique_tenant_match, TENANT_MATCH_RULES))
    fallback_outcome = when(
        coalesce(*TENANT_MATCH_RULES).isNull(), "unknown"
    ).otherwise("ambiguous")
    assigned = joined.withColumns(
        {
            "tenant": first_match["tenant"],
            "outcome": coalesce(first_match["test"], fallback_outcome),
        }
    )
    return assigned.select(*HISTORY.columns, "outcome")


def _aggregate_candidate_tenants(
    candidates: DataFrame, keys: list[str], test: str
) -> DataFrame:
    return (
        candidates.dropna(subset=[*keys, "tenant"])
        .groupBy(*keys)
        .agg(collect_set("tenant").alias(test))
    )


def _unique_tenant_match(test: str) -> Column:
    return when(
        size(test) == 1, struct(lit(test).alias("test"), get(test, 0).alias("tenant"))
    )
