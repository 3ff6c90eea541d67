"""Where jobs put the files they write.

Jobs that write (sinks, streaming checkpoints, lineage cuts) take an explicit
path. When a query needs a fresh place of its own, it takes a new folder under
the shared folder the cluster names in ``spark.checkpoint.dir``; that folder
must be visible to every executor, so a machine-local temporary folder is only
used in local mode, and only when the setting is absent.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


_own_dirs: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Return the session's shared work folder (``spark.checkpoint.dir``).

    In local mode with no setting, a new temporary folder is made once for the
    application. On a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster needs a shared folder for job output"
        )
    application = spark.sparkContext.applicationId
    if application not in _own_dirs:
        _own_dirs[application] = tempfile.mkdtemp(prefix="tableprep-")
        spark.sparkContext.setCheckpointDir(_own_dirs[application])
    return _own_dirs[application]


def new_run_dir(spark: SparkSession, tag: str) -> str:
    """A path that does not exist yet, unique to this call, under the shared folder."""
    return f"{shared_dir(spark)}/tableprep/{tag}-{uuid.uuid4().hex[:12]}"


def new_table_name(prefix: str) -> str:
    """A table or database name that no earlier call has used."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def saved(df: DataFrame, tag: str) -> DataFrame:
    """The rows written as Parquet to a new folder under spark.checkpoint.dir, and read from there.

    It cuts the lineage: later steps, and tasks of lost executors, read the
    files instead of computing the rows again.
    """
    return Scratch(df.sparkSession).save(df, tag)


class Scratch:
    """Intermediate tables of one job, which it removes once their readers have stored what they made of them."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._own: list[tuple[DataFrame, str]] = []

    def save(self, df: DataFrame, tag: str) -> DataFrame:
        path = new_run_dir(self.spark, tag)
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._own.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Remove the folders of these tables, which save must have returned."""
        gone = [(table, path) for table, path in self._own if any(table is t for t in tables)]
        self._own = [own for own in self._own if not any(own[0] is t for t in tables)]
        for _, path in gone:
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        # Spark deletes shuffle files when a collection finds that nothing refers to them. By itself it may look only every half hour.
        self.spark.sparkContext._jvm.System.gc()

    def finish(self, df: DataFrame, tag: str) -> DataFrame:
        """Save the job's result and remove everything else."""
        result = self.save(df, tag)
        self.drop(*[table for table, _ in self._own if table is not result])
        return result
