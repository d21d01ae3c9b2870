"""Sources: Parquet extracts, JDBC databases, CSV exports and catalog tables."""

from sellerkpi.sources.tables import SourceSet, as_source_set, read_declared

__all__ = ["SourceSet", "as_source_set", "read_declared"]
