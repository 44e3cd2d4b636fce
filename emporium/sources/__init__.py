"""Sources and sinks: raw table readers, Parquet writers, encoding detection."""

from emporium.sources.encoding import detect_encoding
from emporium.sources.raw import read_csv, read_parquet, read_raw_table, stream_glob, table_path
from emporium.sources.sinks import write_parquet

__all__ = ["detect_encoding", "read_csv", "read_parquet", "read_raw_table", "stream_glob", "table_path", "write_parquet"]
