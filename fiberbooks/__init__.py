"""PySpark back-office analytics for fiber rollouts: works, ports, contracts, ledger and dollar exchange rates."""

__version__ = "0.1.0"
