"""Structured Streaming jobs over landed pages and deliveries.

The feed can revise events years later, so no job uses a watermark and late data is never dropped.
"""
