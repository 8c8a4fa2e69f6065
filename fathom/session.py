"""Session-level helpers: the shared work folder, lineage cuts and size-checked broadcasts.

Iterative jobs (PageRank, spanning forests, ledger settlement, long smoothing) grow their
logical plans with every step. They cut lineage with ``DataFrame.checkpoint`` into the folder
the cluster names in ``spark.checkpoint.dir``; that folder is shared storage, so a lost
executor does not lose the cut. Job outputs (quarantines, result tables) go below the same
folder unless the caller names an output folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_CONF = "spark.checkpoint.dir"
_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffle_files_freed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query that ends inside the block."""
    before = spark.conf.get(_CLEANUP_CONF, None)
    spark.conf.set(_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP_CONF)
        else:
            spark.conf.set(_CLEANUP_CONF, before)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only where none is configured.

    On a cluster the folder must be configured (shared storage); a machine-local folder is
    only chosen for a local master, as in tests.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; iterative jobs need a shared folder for "
                "checkpoints on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="fathom-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/fathom-output/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialise ``df`` reliably; return a frame whose plan starts at the checkpoint, and its rows.

    The frame is persisted and counted first, so the returned plan carries the measured size
    instead of the optimiser's estimate; self-joins in loops otherwise compound the estimate
    until it is meaningless. The persisted copy is released afterwards.
    """
    checkpoint_dir(df.sparkSession)
    df = df.persist()
    n = df.count()
    cut = df.select("*").checkpoint(eager=True)
    df.unpersist()
    return cut, n


def cut_lineage(df: DataFrame) -> DataFrame:
    """``cut_lineage_counted`` without the row count."""
    return cut_lineage_counted(df)[0]


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class ScratchTables:
    """Intermediate tables of one iterative run, written below a fresh folder of the shared one.

    Writing a step as Parquet and reading it back cuts the lineage in one job, and the new
    plan starts from the files' real size. The step's shuffle files, no longer needed, are freed
    at once, so a long run holds those of one step. ``close`` removes the run's own folder only.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.root = work_dir(spark, f"{job}-steps")
        self._n = 0
        self._kept = 1

    def _path(self, n: int) -> str:
        return f"{self.root}/step-{n:05d}"

    @property
    def newest(self) -> str:
        """Path of the step table written last."""
        return self._path(self._n)

    def cut(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next step table and return it read back."""
        self._n += 1
        path = self._path(self._n)
        with _shuffle_files_freed(self.spark):
            df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def cut_counted(
        self, df: DataFrame, condition: Column | None = None, columns: list[str] | None = None
    ) -> tuple[DataFrame, int]:
        """``cut``, also counting rows (or rows meeting ``condition``) during the same write.

        ``columns`` optionally narrows what is written, after the condition is evaluated.
        """
        cond = F.lit(True) if condition is None else condition
        obs = Observation()
        observed = df.observe(obs, F.count_if(cond).alias("n"))
        table = self.cut(observed.select(*columns) if columns else observed)
        return table, int(obs.get["n"])

    def keep_newest(self) -> None:
        """Delete the run's step tables but the newest, once nothing reads the older ones."""
        for n in range(self._kept, self._n):
            hpath, fs = _hadoop_path(self.spark, self._path(n))
            fs.delete(hpath, True)
        self._kept = max(self._kept, self._n)

    def close(self) -> None:
        hpath, fs = _hadoop_path(self.spark, self.root)
        if fs.exists(hpath):
            fs.delete(hpath, True)


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads no more than ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is proven to be small.

    Beyond the bound the frame is returned unchanged, so the join shuffles both sides and
    adaptive execution may still split skewed partitions.
    """
    return F.broadcast(df) if fits(df, max_rows) else df
