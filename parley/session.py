"""Session defaults and the shared work folder.

Jobs that must cut lineage, keep streaming checkpoints or write table
snapshots use the folder the cluster names in ``spark.checkpoint.dir``.
It is read from the session and never invented here: on a cluster it must be
a shared file system, so a machine-local temporary folder would be wrong.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


#: The setting that bounds the bytes of rows sent to Python at once, and its value here.
BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))


def bound_batches(spark: SparkSession) -> None:
    """Bound the rows sent to Python at once by their size, unless the session does.

    By default Spark counts rows only, and 10,000 pages can be gigabytes.
    """
    if spark.conf.get(BATCH_BYTES[0], None) is None:
        spark.conf.set(*BATCH_BYTES)


#: Settings that bound what a Parquet writer holds of very long rows. It looks at its memory after every row instead of
#: after 100, and keeps texts that many rows repeat once per file part, up to 128 MB of them.
LONG_ROWS = {"parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": "100",
             "parquet.block.size.row.check.min": "10", "parquet.dictionary.page.size": str(128 << 20)}


def bound_pages(spark: SparkSession) -> None:
    """Let Parquet files with rows of many megabytes be written in bounded memory, unless the session has its own settings."""
    for key, value in LONG_ROWS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def build_session(master: str | None = None, app_name: str = "parley",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings these jobs assume.

    Adaptive execution re-plans joins and coalesces partitions at run time;
    skew-join splitting handles the hot sender and the hot host; the session
    zone is UTC so that zone-less stamps and day boundaries agree with the
    stored data.  The web UI is off: batch jobs need no server.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        BATCH_BYTES[0]: BATCH_BYTES[1],
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session.

    On a cluster the caller must configure ``spark.checkpoint.dir`` (or call
    ``SparkContext.setCheckpointDir``); without it this raises.  Only a
    session in local mode, where driver and executors share one machine,
    gets a fresh temporary folder of its own when none is set.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="parley-local-"))
        folder = sc.getCheckpointDir()
    if not folder:
        raise ValueError("spark.checkpoint.dir is not set; jobs that write "
                         "snapshots or checkpoints need a shared folder")
    return folder.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any store Spark reads.

    A fault of the store raises; it never counts as "not there".
    """
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused path below the shared folder for one run's output."""
    return f"{shared_folder(spark)}/parley-{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used after remote calls, so that later branches and task retries read the
    stored results instead of calling the service again.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)
