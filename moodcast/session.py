"""Session and scratch-space helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "moodcast") -> SparkSession:
    """A local session with the settings the jobs expect (tests, notebooks)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        # Sample tables are single files: deal their rows out before parsing.
        .config("spark.moodcast.parsePartitions", str(shuffle_partitions))
        # Fall back from whole-stage code generation when a generated method is
        # larger than the JIT compiles (8000 bytes): the 46-field observation
        # parse otherwise runs as interpreted bytecode, several times slower.
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names, or a fresh local one when unset.

    On a cluster ``spark.checkpoint.dir`` names shared storage; only sessions that
    leave it unset (tests, a laptop) get a private temporary folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to shared storage: executors on other machines "
                "cannot read a folder local to one of them"
            )
        configured = tempfile.mkdtemp(prefix="moodcast-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job's intermediate files."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet under the checkpoint folder and read back.

    Steps that share an expensive table read it from there. It also cuts the lineage: a
    lost executor costs a reread, not a recomputation. The folder goes when the session's
    JVM ends, so a result must be written or collected before.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
