"""Session settings and the shared work folder.

Jobs that must cut lineage or write intermediate tables do so under the
folder the cluster names in ``spark.checkpoint.dir``, so the files survive
the loss of any executor.  A local session without that setting gets a
fresh temporary folder; a cluster session without it is an error.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins by
# runtime size (size-checked broadcasts), splits skewed join partitions and
# coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running audit jobs")
        root = tempfile.mkdtemp(prefix="retail-audit-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder path unique to this run under the checkpoint root (not created)."""
    return f"{checkpoint_root(spark)}/retail_audit/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write `df` once as Parquet under the work folder and read it back.

    This cuts the lineage: later jobs read the written table instead of
    re-running the plan, and a lost executor only costs re-reading files.
    """
    path = new_work_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of a table stored in few files to all cores, before costly expressions.

    A scan cannot split a row group, so such a table would keep one or two
    tasks busy while the others wait.  A table with enough scan tasks for half
    the cores stays as it is and is not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df


# Independent Spark jobs submitted at once.
JOBS_AT_ONCE = 8


def run_together(calls: list[Callable]) -> list:
    """Run independent Spark jobs side by side; returns their results in order.

    Small writes leave most of a cluster idle when they follow one another.
    All calls end before the first error, if any, is raised.
    """
    if not calls:
        return []
    session = SparkSession.active()
    with ThreadPoolExecutor(min(JOBS_AT_ONCE, len(calls))) as pool:
        waiting = [pool.submit(inheritable_thread_target(session)(call)) for call in calls]
    return [w.result() for w in waiting]
