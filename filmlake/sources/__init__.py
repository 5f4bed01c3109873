"""Reading CSV deliveries and Parquet tables, and writing the ingested tables."""
