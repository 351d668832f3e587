"""The daily aggregate model, analytical queries on it, and catalog-wide summaries."""
