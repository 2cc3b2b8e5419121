"""Domain-agnostic DataFrame operators: keyed merges, and skew-tolerant joins and windows."""
