"""Intermediate Parquet tables on shared cluster storage, which survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from minutebars.session import get_job_dir, overridden

MaterializeFn = Callable[[DataFrame], DataFrame]

# Without this, a finished step's shuffle files stay on disk until a later garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet table at ``path``, clean up its shuffle files and read it back."""
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a function that materializes a DataFrame as a temporary Parquet table.

    Unlike checkpoints, these tables support column pruning and give the planner size statistics.
    Their directory is deleted when the context exits, so final results must be stored elsewhere.
    """
    scratch_dir = get_job_dir(spark, None)
    table_ids = count()

    def write_scratch(df: DataFrame) -> DataFrame:
        return stored(df, f"{scratch_dir}/{next(table_ids)}")

    try:
        yield write_scratch
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(hadoop_path, True)
