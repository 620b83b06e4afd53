"""Readers: station tables, archives of text members, CSV and Parquet folders."""
