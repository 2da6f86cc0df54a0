"""Readers: CSV and JSON Lines files, stored tables, and landing folders read as streams."""

from spillway.sources.files import (
    CSV_READ_OPTIONS,
    MEETINGS_SCHEMA,
    MEETINGS_TIMESTAMP_FORMAT,
    MODIS_CSV_SCHEMA,
    VIIRS_CSV_SCHEMA,
    read_csv,
    read_json,
    read_table,
)

__all__ = [
    "CSV_READ_OPTIONS", "MEETINGS_SCHEMA", "MEETINGS_TIMESTAMP_FORMAT", "MODIS_CSV_SCHEMA",
    "VIIRS_CSV_SCHEMA", "read_csv", "read_json", "read_table",
]
