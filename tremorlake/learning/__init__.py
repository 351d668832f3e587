"""Train ML models on the event catalog, save them and evaluate them on held-out events."""
