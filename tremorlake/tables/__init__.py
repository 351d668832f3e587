"""Storage layers: date-partitioned Parquet tables under a common root folder."""
