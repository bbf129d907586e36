"""Room for intermediate data, in the shared folder that the cluster names in ``spark.checkpoint.dir``.

What is written there outlives any executor. Results are read from it lazily, so nothing here is removed again: give
the folder an expiry rule.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, expr

from pannier.session import is_single_machine

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only single-machine sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="pannier-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def unique_name(prefix: str) -> str:
    """Return ``prefix`` with a random suffix to avoid name collisions between runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return an unused path in the shared folder."""
    return f"{get_shared_folder(spark)}/{unique_name(prefix)}"


def create_scratch_database(spark: SparkSession, prefix: str) -> str:
    """Create an empty database in the shared folder and return its name."""
    name = unique_name(prefix)
    spark.sql(
        f"CREATE DATABASE {name} LOCATION :folder",
        {"folder": f"{get_shared_folder(spark)}/{name}"},
    )
    return name


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, truncating its lineage and giving the optimizer its actual size."""
    path = new_scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_and_count(df: DataFrame, where: str = "true") -> tuple[DataFrame, int]:
    """Materialize ``df`` and, in the same pass, count the rows that match the SQL predicate ``where``."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, count_if(expr(where)).alias("rows"))
    )
    return materialized_df, observation.get["rows"]


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``. Unlike Parquet, this preserves row order and supports any column name or type."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
