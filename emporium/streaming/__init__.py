"""Incremental and streaming maintenance of bronze orders and the daily sales mart."""
