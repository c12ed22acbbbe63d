"""Replacing a whole set of tables while others read it.

A lasting folder holds one sub-folder per version and a small table,
``published``, that names the complete ones.  A job writes its tables into a new
version and adds one row to ``published`` at the very end, so readers see
either all old tables or all new ones, a job stopped midway changes nothing, and
rows that are no longer supplied are gone.  Old versions stay until their owner
removes them; someone may still be reading them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tillflow.session import join_path

SCHEMA = "number long, folder string"


def _published(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(SCHEMA).parquet(join_path(root, "published"))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _newest(spark: SparkSession, root: str) -> tuple[int, str | None]:
    known = _published(spark, root)
    newest = known.agg(F.max(F.struct("number", "folder")).alias("v")).first().v if known else None
    return (newest.number, newest.folder) if newest else (0, None)


def current_folder(spark: SparkSession, root: str) -> str:
    """The folder of the newest complete version, or ``root`` itself if it has no versions."""
    _, folder = _newest(spark, root)
    return join_path(root, folder) if folder else root


@contextmanager
def new_version(spark: SparkSession, root: str) -> Iterator[str]:
    """A new folder to write tables into; it is published when the block ends without an error."""
    folder = f"version-{uuid.uuid4().hex[:12]}"
    yield join_path(root, folder)
    number, _ = _newest(spark, root)
    (spark.createDataFrame([(number + 1, folder)], SCHEMA).coalesce(1)
     .write.mode("append").parquet(join_path(root, "published")))
