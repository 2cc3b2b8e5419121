"""Bills and payments: statements, receivables, revenue and anomalies. The ledger is the largest table and is
heavily skewed toward the house account."""
