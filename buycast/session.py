"""SparkSession setup and helpers for checkpointing, package distribution and concurrent jobs."""

import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Partition columns have low cardinality, so concurrent writers avoid a sort before writing.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Tree scoring processes a batch one split at a time, so larger batches cost less per row.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "32768",
    # Jobs run many small queries; these settings reduce plan construction and codegen overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_lock = threading.Lock()
_contexts_with_package = weakref.WeakSet()


def build_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on ``cores`` local cores, or on the ``spark-submit`` master."""
    builder = SparkSession.builder.appName("buycast").config(map=_SETTINGS)
    if cores is not None:
        builder = builder.master(f"local[{cores}]").config(
            "spark.sql.shuffle.partitions", cores
        )
        # Python tasks are short on small data, and loopback TCP adds up to 40 ms to each.
        builder = builder.config("spark.python.unix.domain.socket.enabled", "true")
    return builder.config(map=dict(settings or {})).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach: ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder all executors can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="buycast-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in tasks, whether or not the executors have it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _lock:
        if sc in _contexts_with_package:
            return
        zip_path = Path(
            SparkFiles.getRootDirectory(), "outbox", f"buycast-{uuid.uuid4().hex}.zip"
        )
        zip_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(zip_path, "w", strict_timestamps=False) as zip_file:
            for source_path in package_dir.rglob("*.py"):
                zip_file.write(source_path, source_path.relative_to(package_dir.parent))
        sc.addPyFile(str(zip_path))
        _contexts_with_package.add(sc)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def session_with(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a new session with the SQL config of ``spark``, overridden by ``settings``.

    The overrides do not affect other threads using the original session.
    """
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited_conf.get(key) != value and new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session


def run_concurrently[T](
    spark: SparkSession, steps: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent steps in a thread pool so their Spark jobs share the cluster."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(wrap_target(step)) for step in steps]
        return [future.result() for future in futures]
