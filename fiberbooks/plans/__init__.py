"""Batch jobs. Each reads its sources and the previous state, and publishes its tables in one release."""
