"""Column expressions for parsing a port's seal, state and customer code, and a work's list of access points."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    isnotnull,
    split,
    upper,
    when,
)

from fiberbooks import rules
from fiberbooks.functions.text import (
    ColumnOrName,
    contains_ignoring_case,
    digits_as_number,
    remove_chars,
)


def port_tenant(seal: ColumnOrName = "precinto") -> Column:
    """Derive the tenant from a port's seal. A port without a seal belongs to neither tenant, so null stays null."""
    has_bwa_marker = contains_ignoring_case(seal, rules.BWA_SEAL_MARKER)
    return when(has_bwa_marker, rules.BWA).when(isnotnull(seal), rules.MAIN)


def port_code(code: ColumnOrName = "codigo_cliente") -> Column:
    """Parse the billing code entered on a port's terminal as a number; null if it is invalid."""
    return digits_as_number(code)


def port_in_use(state: ColumnOrName = "estado") -> Column:
    """True for a reserved or occupied port. The match is case-insensitive but does not trim whitespace."""
    return upper(state).isin(rules.RESERVED_STATE, rules.OCCUPIED_STATE)


def nap_labels(naps: ColumnOrName = "naps") -> Column:
    """Split a comma-separated list into distinct non-empty labels, removing spaces but preserving dots, tabs and case."""
    return array_distinct(array_remove(split(remove_chars(naps, " "), ","), ""))


def nap_key(label: ColumnOrName = "nap") -> Column:
    """Remove the dots from a label to match how access points are registered per work."""
    return remove_chars(label, ".")
