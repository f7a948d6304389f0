"""Writers: the Parquet report store and message publishing."""
