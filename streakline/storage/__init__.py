"""Parquet tables with idempotent writes, and shared scratch space."""
