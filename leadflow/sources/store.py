"""Committed table writes in the cluster's shared folder.

Jobs that must survive a lost executor or a restart write their results as
Parquet folders under the folder the session names in
``spark.checkpoint.dir``. A write is committed when Spark's job committer
leaves ``_SUCCESS`` in the folder; a restarted job skips committed steps
and redoes the rest. Writing and reading back also cuts the lineage of a
long plan.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Taken from ``spark.checkpoint.dir``. Only a local session without that
    setting gets a fresh folder of its own; a cluster session must name one,
    because a machine-local folder is not visible to other executors.
    """
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for this cluster session")
    folder = tempfile.mkdtemp(prefix="leadflow-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


def lasting_location(spark: SparkSession, name: str, base_dir: str) -> str:
    """The folder where job ``name`` keeps its tables on the dumps of ``base_dir`` from run to run.

    It lies in the folder that ``spark.checkpoint.dir`` names, not in the one
    that each session makes for itself there.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or shared_dir(spark)
    return f"{root.rstrip('/')}/{name}/{hashlib.sha256(base_dir.rstrip('/').encode()).hexdigest()[:32]}"


def run_location(spark: SparkSession, name: str, base_dir: str) -> str:
    """The folder of one run of job ``name`` over the dumps of ``base_dir`` as they are now.

    A stopped run is found again and taken up as long as the dumps are the same;
    new or changed dumps start a new run.
    """
    fs, path = _fs(spark, base_dir)
    state = []
    for found in fs.listStatus(path):
        size = fs.getContentSummary(found.getPath())
        state.append((found.getPath().getName(), found.getModificationTime(), size.getLength(), size.getFileCount()))
    return f"{lasting_location(spark, name, base_dir)}/{hashlib.sha256(repr(sorted(state)).encode()).hexdigest()[:32]}"


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A fresh folder for the intermediate tables of one run of job ``name``, deleted at the end.

    What the job returns must be written elsewhere before the folder goes.
    """
    folder = new_location(spark, name)
    try:
        yield folder
    finally:
        fs, path = _fs(spark, folder)
        fs.delete(path, True)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return the committed table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def committed_step(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Run ``build`` and commit its result at ``path`` unless already committed.

    Re-running a job after a stop skips every committed step and reads its
    output instead, so a restart never duplicates a load.
    """
    if not is_committed(spark, path):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint in the shared folder (never a local checkpoint)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
