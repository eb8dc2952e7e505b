"""Session-level helpers shared by jobs: the shared folder and exact money sums."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Money is summed as a decimal so that totals do not depend on the order in
# which partitions are combined; six places keep cent values exact and leave
# sub-cent products (such as a 15% discount) practically unrounded.
MONEY = "decimal(38,6)"


def money_sum(col: Column | str) -> Column:
    """Order-independent sum of a money column, returned as a double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(MONEY)).cast("double")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    It is read from ``spark.checkpoint.dir``.  Only a local session without
    that setting gets a fresh temporary folder of its own.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A folder under the shared folder that belongs to one run of ``job``."""
    return f"{shared_dir(spark)}/larder/{job}/{uuid.uuid4().hex}"


def warehouse(spark: SparkSession) -> str:
    """The folder where jobs publish their tables (``larder.warehouse`` or the shared folder)."""
    return spark.conf.get("larder.warehouse", None) or f"{shared_dir(spark)}/larder/warehouse"


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared folder, so that its later uses neither repeat the work nor lose it."""
    shared_dir(df.sparkSession)
    return df.select("*").checkpoint()


# Largest side, in bytes of its values as text, that operators broadcast to every task.
BROADCAST_BYTES = 64 << 20


def bounded_broadcast(df, max_bytes: int = BROADCAST_BYTES):
    """``df`` marked for broadcast when its values take at most ``max_bytes``, else unchanged.

    One small job measures it; beyond the bound Spark chooses the join (sort-merge, or adaptive broadcast).
    """
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))).first()[0]
    return F.broadcast(df) if (size or 0) <= max_bytes else df


_SHIPPED = "larder.shippedPackage"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python tasks, once per session.

    Operators that run Python inside tasks need ``larder`` on the executors;
    when it is not installed there, a zip of the package is written to this
    run's folder under the shared folder and added with ``addPyFile``.
    """
    if spark.conf.get(_SHIPPED, None):
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = job_folder(spark, "package")
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    if "://" in local:
        local = tempfile.mkdtemp(prefix="larder-")
    os.makedirs(local, exist_ok=True)
    target = os.path.join(local, "larder.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    z.write(full, os.path.join("larder", os.path.relpath(full, root)))
    spark.sparkContext.addPyFile(target)
    spark.conf.set(_SHIPPED, target)
