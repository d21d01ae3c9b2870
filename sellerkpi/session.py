"""Session helpers: the shared work folder and file-system checks.

Jobs that must write intermediate or published data without an explicit path
use a fresh folder under the cluster's shared checkpoint directory
(``spark.checkpoint.dir``), or under the warehouse where that is unset, never a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    # The warehouse is shared by all executors too.
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of ``purpose``."""
    return f"{shared_dir(spark)}/sellerkpi/{purpose}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) if it does not exist yet."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        fs.mkdirs(hpath)


def finished_bases(spark: SparkSession, path: str) -> list[int]:
    """The N of every finished folder ``upto=N`` in ``path``, those with a ``_SUCCESS`` file."""
    fs, folder = _fs_path(spark, path)
    if not fs.exists(folder):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    return [int(n.partition("=")[2]) for n in names
            if n.startswith("upto=") and path_exists(spark, f"{path}/{n}/_SUCCESS")]
