"""Data I/O: table schemas, message decoding, Parquet datasets and shared storage."""
