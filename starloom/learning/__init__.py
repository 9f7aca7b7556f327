"""Models trained on the gold tables with Spark ML."""
