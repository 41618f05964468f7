"""Writers for Parquet directories, incrementally maintained tables, catalog tables and databases."""
