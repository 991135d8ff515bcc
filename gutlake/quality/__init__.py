"""Data quality reports on warehouse errors and records excluded from the datasets."""
