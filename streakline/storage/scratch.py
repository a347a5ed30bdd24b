"""Scratch space that is shared by all executors and survives executor loss.

Each process gets its own new folder under ``spark.checkpoint.dir``. That folder, and only that one,
is deleted when the application exits, so durable results must be written elsewhere.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from streakline.storage.folders import Folder, unique_name

# Writes a DataFrame, with any write options, and returns it read back from storage.
Materializer = Callable[..., DataFrame]

_process_folder_by_root: dict[str, str] = {}


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``.

    Only a local session may go without one; it uses the machine's temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def _get_process_folder(spark: SparkSession) -> str:
    root = scratch_root(spark)
    if root not in _process_folder_by_root:
        _process_folder_by_root[root] = Folder(spark, root).make_temporary("streakline")
    return _process_folder_by_root[root]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this process's scratch folder."""
    return f"{_get_process_folder(spark)}/{unique_name(prefix)}"


def work_path(spark: SparkSession, work_dir: str | None, name: str) -> str:
    """Return the path of ``name`` under ``work_dir``, or a scratch path if ``work_dir`` is not set."""
    return f"{work_dir}/{name}" if work_dir else scratch_path(spark, name)


def store(rows: DataFrame, path: str, **write_options: int | str) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back. Fails if ``path`` already exists."""
    rows.write.options(**write_options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, **write_options: int | str) -> DataFrame:
    """Materialize ``rows`` in a scratch table, truncating the lineage.

    Unlike ``checkpoint()``, a table supports column pruning and gives the planner size statistics,
    so a join broadcasts it only if it really is small.
    """
    return store(rows, scratch_path(rows.sparkSession, "step"), **write_options)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    with Folder(spark, _get_process_folder(spark)).temporary("steps") as folder:
        yield lambda rows, **options: store(
            rows, f"{folder}/{unique_name('step')}", **options
        )
