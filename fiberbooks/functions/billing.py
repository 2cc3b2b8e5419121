"""Column expressions for the amounts, dates and statuses of ledger rows, contracts, account logs and tickets."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, call_function, coalesce, col, lit, when

from fiberbooks import rules
from fiberbooks.functions.text import (
    ColumnOrName,
    as_column,
    contains_ignoring_case,
    equals_ignoring_case,
)

MONEY = "decimal(18,2)"
RATE = "decimal(18,4)"
_CENT = Decimal("0.01")
_RATE_UNITS = 10**4
_INTEGER_DIVISION_LIMIT = 10**12


def is_bill() -> Column:
    """True for a ledger row that is a bill or a credit note."""
    return col("kind") == rules.BILL


def is_payment() -> Column:
    """True for a ledger row that is a payment."""
    return col("kind") == rules.PAYMENT


def is_ordinary_bill() -> Column:
    """True for a bill that is not a credit note, including a bill with a null type."""
    bill_type = col("bill_type_id")
    return is_bill() & (bill_type.isNull() | ~bill_type.isin(*rules.CREDIT_NOTE_TYPES))


def effect() -> Column:
    """Return a ledger row's change to the balance owed: payments and credit notes are negated."""
    return when(is_ordinary_bill(), col("amount")).otherwise(-col("amount"))


def billed_amount() -> Column:
    """Return the bill amount, negated for a credit note; null for a payment."""
    return when(is_bill(), effect())


def paid_amount() -> Column:
    """Return the payment amount; null for a bill."""
    return when(is_payment(), col("amount"))


def signed_amount() -> Column:
    """Return the bill or payment amount, negated only for a credit note."""
    return when(is_bill(), effect()).otherwise(col("amount"))


def to_money(amount: ColumnOrName) -> Column:
    """Cast an amount to `MONEY`, rounding half up to cents."""
    return as_column(amount).cast(MONEY)


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def to_cents(amount: ColumnOrName) -> Column:
    """Convert `MONEY` to bigint cents, which represent any amount exactly and sum much faster than decimals."""
    return (as_column(amount) * 100).cast("bigint")


def from_cents(cents: ColumnOrName) -> Column:
    """Convert cents to `MONEY`."""
    return to_money(as_column(cents) * lit(_CENT))


def money_sum_or_null(amount: ColumnOrName) -> Column:
    """Sum a group's amounts as `MONEY`; null if there are no non-null values."""
    return from_cents(F.sum(to_cents(amount)))


def money_sum(amount: ColumnOrName) -> Column:
    """Sum a group's amounts as `MONEY`; 0 if there are no non-null values."""
    return zero_if_null(money_sum_or_null(amount))


def to_dollars(amount: ColumnOrName, rate: ColumnOrName = "venta") -> Column:
    """Convert a local currency amount to dollars by dividing by a positive exchange rate, rounding half up to cents.

    Integer division is used for amounts that cannot overflow it, as it gives the same result several times faster.
    """
    amount, rate = as_column(amount), as_column(rate)
    scaled_rate = (rate * _RATE_UNITS).cast("bigint")
    rounding_offset = when(amount < 0, -scaled_rate).otherwise(scaled_rate)
    cents = call_function(
        "div", to_cents(amount) * (2 * _RATE_UNITS) + rounding_offset, 2 * scaled_rate
    )
    return when(F.abs(amount) < _INTEGER_DIVISION_LIMIT, from_cents(cents)).otherwise(
        to_money(amount / rate)
    )


def is_active(status: ColumnOrName) -> Column:
    """True for the active contract status (case-insensitive)."""
    return equals_ignoring_case(status, rules.ACTIVE_STATUS)


def is_terminated(status: ColumnOrName) -> Column:
    """True for any status that contains the termination marker, such as `low-process`."""
    return contains_ignoring_case(status, rules.TERMINATED_STATUS_MARKER)


def last_service_end() -> Column:
    """Return the latest end date among a contract's service lines; null if it has none."""
    return array_max("detail_to_dates")


def contract_end() -> Column:
    """Return the contract end date: the last service line's end if terminated, else `to_date`. Null means ongoing."""
    return when(is_terminated("status"), last_service_end()).otherwise(col("to_date"))


def is_fiber_move() -> Column:
    """True for an account log row that records a move to a fiber node."""
    is_node_change = contains_ignoring_case("log_action", rules.NODE_CHANGE_MARKER)
    return is_node_change & contains_ignoring_case("new_value", rules.FIBER_MARKER)


def is_resolved_tech_change() -> Column:
    """True for a technology-change ticket that was closed as resolved; the state must match exactly."""
    return (col("categoria_id") == rules.TECH_CHANGE_CATEGORY) & (
        col("estado") == rules.RESOLVED_STATE
    )
