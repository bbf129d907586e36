"""Ledger of the paths ingested by earlier runs. It grows without bound, so it is only joined, never collected."""

import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pannier.frames import create_small_df
from pannier.sources.files import escape_glob
from pannier.sources.storage import StoragePath
from pannier.workspace import unique_name

LEDGER_SCHEMA = "path STRING"


def record_paths(ledger: StoragePath, paths: Sequence[str]) -> None:
    """Atomically append ``paths`` to the JSON Lines table in the ``ledger`` folder."""
    (ledger / f"{unique_name('paths')}.json").write_text(
        "".join(json.dumps({"path": path}) + "\n" for path in paths)
    )


def find_unrecorded_paths(
    spark: SparkSession, ledger: StoragePath, paths: Sequence[str], below: str = ""
) -> list[str]:
    """Return the ``paths`` not recorded in the ``ledger`` folder, or in its subfolders matching the glob ``below``."""
    ledger_glob = f"{escape_glob(str(ledger))}/{below}"
    if not paths or not StoragePath(spark, ledger_glob).has_match():
        return sorted(paths)
    # Pass the glob twice: Spark first tries a single path literally and logs a stack trace when it doesn't exist.
    recorded_df = spark.read.schema(LEDGER_SCHEMA).json(
        [f"{ledger_glob}/*.json"] * 2, mode="FAILFAST"
    )
    candidates_df = create_small_df(spark, [(path,) for path in paths], LEDGER_SCHEMA)
    return sorted(
        path
        for (path,) in candidates_df.join(recorded_df, "path", "left_anti").collect()
    )
