"""Materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillsift.sources.filesystem import Location

CHECKPOINT_DIR = "spark.checkpoint.dir"

_run_folders: dict[tuple[str, str], str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a local session, whose tasks all see one disk, may fall back on the machine's temporary folder.
    """
    if (
        configured_dir := spark.conf.get(CHECKPOINT_DIR, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return configured_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
    )


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch folder, which is deleted on exit."""
    root = checkpoint_root(spark)
    run_key = (spark.sparkContext.applicationId, root)
    if run_key not in _run_folders:
        folder = f"{root}/tillsift-{uuid4().hex}"
        Location(spark, folder).make_folder_until_exit()
        _run_folders[run_key] = folder
    return f"{_run_folders[run_key]}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage and gives the planner accurate size statistics and a columnar layout.
    """
    return _write_and_reload(
        rows.sparkSession, rows, scratch_path(rows.sparkSession, "table")
    )


@contextmanager
def temporary_table(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of a `with` block, so long-running jobs do not accumulate tables."""
    folder = scratch_path(spark, "temporary")
    with Location(spark, folder).folder_for_a_block():
        yield _write_and_reload(spark, rows, f"{folder}/table")


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty and can prune from joins and unions."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(null_cols).limit(0)


def _write_and_reload(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
