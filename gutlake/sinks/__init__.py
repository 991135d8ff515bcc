"""Writers for Parquet datasets, catalog tables, CSV files and upserted tables."""
