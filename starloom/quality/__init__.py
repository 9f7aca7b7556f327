"""Data quality reports for reviewing source files before they are loaded."""
