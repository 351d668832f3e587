"""Read-only checks on the feed, its revisions and the stored layers."""
