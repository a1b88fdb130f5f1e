"""Session settings the jobs rely on, and the shared work folder.

Jobs never pick a machine-local scratch folder: intermediate tables, exported
files and stream checkpoints go under the folder the cluster names in
``spark.checkpoint.dir``. Only when that is unset (a laptop, a test) does
``work_dir`` choose a local one and register it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: adaptive execution (runtime coalescing of small
# shuffle partitions and splitting of skewed join partitions) and UTC.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    app_name: str = "sellwise", master: str | None = None, **conf: str
) -> SparkSession:
    """Create or reuse a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set, a session on one machine gets a local folder, which is
    registered as the checkpoint folder; on a cluster that is an error, since
    executors would not see each other's files.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if configured:
        if not current.isDefined():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current.isDefined():
        return str(current.get()).rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="sellwise-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused location under the shared work folder."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet under the shared work folder and read back, for
    results that several steps read."""
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right under ``path``, none if it does not exist."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    return sorted(f.getPath().getName() for f in found if f.isDirectory())


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's ``spark.sql.shuffle.partitions`` as a number: Spark's own
    default when it is not set, the default parallelism when it is not a plain number."""
    value = str(spark.conf.get("spark.sql.shuffle.partitions")).strip()
    return int(value) if value.isdigit() and int(value) > 0 else spark.sparkContext.defaultParallelism
