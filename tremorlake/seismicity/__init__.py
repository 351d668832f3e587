"""Seismicity analysis: duplicate events, sequences, aftershocks and magnitude statistics."""
