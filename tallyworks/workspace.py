"""Shared scratch space for intermediate tables, under the folder in ``spark.checkpoint.dir``."""

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyworks.errors import TallyworksError
from tallyworks.sources.storage import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

logger = logging.getLogger(__name__)

# Maps each shared root to this process's folder for intermediate tables.
_intermediate_folders: dict[str, str] = {}


def get_shared_root(spark: SparkSession) -> str:
    """Return the root folder accessible to all executors.

    It must be configured on a cluster. In local mode it defaults to a temporary folder that is
    removed when the application ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise TallyworksError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = Location(spark, f"file:{tempfile.gettempdir()}")
    sc.setCheckpointDir(temp_dir.make_temporary_subfolder("tallyworks"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder without creating it."""
    path = Location(spark, f"{get_shared_root(spark)}/{label}-{uuid.uuid4().hex}").path
    logger.info("Saving %s under %s", label, path)
    return path


def create_scratch_database(spark: SparkSession, label: str) -> str:
    """Create an empty catalog database in the shared folder and return its name."""
    name = f"{label}_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION :folder",
        {"folder": new_scratch_path(spark, label)},
    )
    return name


def save_and_read(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and read it back."""
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame, label: str = "step") -> DataFrame:
    """Compute ``df`` once, write it to the shared folder and read it back.

    This truncates lineage, survives executor loss, and gives the optimizer accurate size
    statistics. The files are kept until the application ends.
    """
    folder = _get_intermediate_folder(df.sparkSession)
    return save_and_read(df, f"{folder}/{label}-{uuid.uuid4().hex}")


def _get_intermediate_folder(spark: SparkSession) -> str:
    root = get_shared_root(spark)
    if root not in _intermediate_folders:
        _intermediate_folders[root] = Location(spark, root).make_temporary_subfolder(
            "intermediate"
        )
    return _intermediate_folders[root]
