"""Jobs that modify the warehouse tables: loads, backfills, rebuilds and replays."""
