"""Reading the ledger: Parquet tables with their export schemas, the export text by column
position, and file sizes."""
