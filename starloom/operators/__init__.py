"""DataFrame operators for any star schema. Column names come from ``starloom.model``."""
