"""Sources: Parquet table folders, CSV file sets and JDBC databases."""
from canopy.sources.exports import ExportFolder, read_export
from canopy.sources.tables import LayerFolder, ParquetFolder, as_declared, list_folder, read_source_table

__all__ = [
    "ExportFolder",
    "LayerFolder",
    "ParquetFolder",
    "as_declared",
    "list_folder",
    "read_export",
    "read_source_table",
]
