"""Reading the stored tables of a data folder.

Each table is a Parquet dataset ``<root>/<name>.parquet``.  Reads are lazy and
never cached here, so Catalyst pushes filters and column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PROFILES = "viewer_profiles"
VIEWS = "title_views"
CATALOG = "title_catalog"
VECTORS = "title_vectors"
LABEL_HISTORY = "label_history"
OBJECT_VERSIONS = "object_versions"
GENRE_CENTROIDS = "genre_centroids"
HABIT_CENTROIDS = "habit_centroids"
SEGMENT_NAMES = "segment_names"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))
