"""Readers and writers: CSV, Parquet, landed JSON responses, exports and
versioned tables."""

from tidyspark.sources.files import (
    LEDGER_NULL_TOKENS,
    export_dataset,
    mask_null_tokens,
    read_csv,
    read_csv_as_text,
    read_optional,
    read_table,
    read_written_csv,
    stage_table,
    write_csv,
)
from tidyspark.sources.versioned import Version, VersionedTable

__all__ = [
    "LEDGER_NULL_TOKENS", "Version", "VersionedTable", "export_dataset", "mask_null_tokens", "read_csv",
    "read_csv_as_text", "read_optional", "read_table", "read_written_csv", "stage_table", "write_csv",
]
