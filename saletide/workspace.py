"""Manage intermediate tables and default output directories on storage shared by all executors."""

import io
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from saletide.session import configured
from saletide.sources.files import resolve_hadoop_path, write_bytes

_contexts_with_package = weakref.WeakSet()
# Upstream shuffle files are no longer needed once a table is written, so clean them up to free executor disk space.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="saletide-"))
    return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the SparkContext's checkpoint directory, if unset, so that iterative fits can truncate their lineage."""
    checkpoint_dir = get_checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/saletide/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique path under the checkpoint directory and delete it when the context exits."""
    scratch_dir = new_scratch_path(spark, "scratch")
    try:
        yield scratch_dir
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(hadoop_path, True)


def _delete_on_exit(spark: SparkSession, scratch_path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, scratch_path)
    file_system.deleteOnExit(hadoop_path)


def _write_scratch(rows: DataFrame, **options) -> tuple[DataFrame, str]:
    spark = rows.sparkSession
    scratch_dir = new_scratch_path(spark, "scratch")
    with configured(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.options(**options).parquet(scratch_dir)
    _delete_on_exit(spark, scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir), scratch_dir


def materialize(rows: DataFrame, **write_options) -> DataFrame:
    """Write ``rows`` to Parquet under the checkpoint directory and return a DataFrame that reads it back.

    The files survive executor loss and allow column pruning in downstream reads. They are deleted
    when the application exits.
    """
    return _write_scratch(rows, **write_options)[0]


@contextmanager
def temporary_table(rows: DataFrame, **write_options) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files as soon as the context exits."""
    materialized_df, scratch_dir = _write_scratch(rows, **write_options)
    try:
        yield materialized_df
    finally:
        file_system, hadoop_path = resolve_hadoop_path(rows.sparkSession, scratch_dir)
        file_system.delete(hadoop_path, True)


@contextmanager
def temporary_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize`` whose tables are all deleted when the context exits."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(temporary_table(rows))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, so that executors don't need it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    # If the package isn't a directory, it was loaded from a --py-files archive, which Spark already distributes.
    if sc in _contexts_with_package or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    zip_path = f"{new_scratch_path(spark, 'package')}.zip"
    write_bytes(spark, zip_path, zip_buffer.getvalue())
    _delete_on_exit(spark, zip_path)
    file_system, hadoop_path = resolve_hadoop_path(spark, zip_path)
    sc.addPyFile(file_system.makeQualified(hadoop_path).toUri().toString())
    _contexts_with_package.add(sc)
