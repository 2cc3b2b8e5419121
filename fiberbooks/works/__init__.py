"""Construction works data from the project management tool's monthly exports."""
