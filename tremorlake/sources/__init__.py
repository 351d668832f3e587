"""Event ingestion and export: the paginated feed, saved pages, delivery logs and page exports."""
