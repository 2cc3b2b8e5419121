"""Machine learning models: churn risk, work budgets, payment segments and next month's collections."""
