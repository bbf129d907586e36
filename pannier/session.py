"""Spark session setup, and context managers for temporary changes to session state."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

Settings = Mapping[str, str | int | bool]

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Dynamic overwrite replaces only the partitions present in the output, and only after all tasks succeed.
DYNAMIC_OVERWRITE = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}

# Spark sends Python Arrow batches of up to 64 MB by default, and an executor holds several off-heap copies of each.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20


def build_session(
    master: str | None = None, conf: Settings | None = None, metastore: bool = False
) -> SparkSession:
    """Build a session for non-interactive jobs. ``metastore`` enables persistent tables and Hive DDL."""
    builder = SparkSession.builder.appName("pannier").config(
        map={"spark.ui.enabled": False, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    if metastore:
        builder = builder.enableHiveSupport()
    return builder.getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether all executors share this machine's local disk."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def small_batch_settings(spark: SparkSession) -> Settings:
    """Return the config that reduces the Arrow batch size, or an empty config if the session already sets one."""
    return (
        {BATCH_SETTING: BATCH_BYTES}
        if spark.conf.get(BATCH_SETTING, None) is None
        else {}
    )


@contextmanager
def settings(spark: SparkSession, conf: Settings | None = None) -> Iterator[None]:
    """Temporarily apply ``conf``, restoring the previous values on exit."""
    conf = conf or {}
    original = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        _restore_settings(spark, original)


@contextmanager
def settings_undone(spark: SparkSession) -> Iterator[None]:
    """On exit, revert any config changes made inside the block."""
    original = spark.conf.getAll
    try:
        yield
    finally:
        _restore_settings(
            spark,
            {
                key: original.get(key)
                for key, _ in original.items() ^ spark.conf.getAll.items()
            },
        )


@contextmanager
def current_database(
    spark: SparkSession, database: str | None = None
) -> Iterator[None]:
    """Temporarily use ``database``. Restore the original catalog and database on exit, even if the block switched."""
    original_catalog = spark.catalog.currentCatalog()
    original_database = spark.catalog.currentDatabase()
    try:
        if database:
            spark.catalog.setCurrentDatabase(database)
        yield
    finally:
        spark.catalog.setCurrentCatalog(original_catalog)
        spark.catalog.setCurrentDatabase(original_database)


@contextmanager
def temporary_views(
    spark: SparkSession, views: Mapping[str, DataFrame] | None = None
) -> Iterator[None]:
    """Register ``views`` as temporary views, restoring the session's original temporary views on exit."""
    # The public catalog API exposes only a view's current rows, so get its definition from the internal session catalog.
    catalog = spark._jsparkSession.sessionState().catalog()
    original_views = {
        name: catalog.getRawTempView(name).get()
        for name in _temporary_view_names(spark)
    }
    try:
        for name, df in (views or {}).items():
            df.createOrReplaceTempView(name)
        yield
    finally:
        for name in _temporary_view_names(spark) - original_views.keys():
            spark.catalog.dropTempView(name)
        for name, definition in original_views.items():
            catalog.createTempView(name, definition, True)


@contextmanager
def temporary_functions_undone(spark: SparkSession) -> Iterator[None]:
    """On exit, drop temporary functions created in the block and restore any scalar ones it replaced or dropped."""
    state = spark._jsparkSession.sessionState()
    names = _temporary_function_names(spark)
    registry = state.functionRegistry()
    identifiers = (state.sqlParser().parseFunctionIdentifier(n) for n in names)
    original_functions = [
        (
            identifier,
            registry.lookupFunction(identifier).get(),
            registry.lookupFunctionBuilder(identifier).get(),
        )
        for identifier in filter(registry.functionExists, identifiers)
    ]
    try:
        yield
    finally:
        for name in _temporary_function_names(spark) - names:
            spark.sql(f"DROP TEMPORARY FUNCTION {name}")
        for function in original_functions:
            registry.registerFunction(*function)


def _restore_settings(spark: SparkSession, values: Mapping[str, str | None]) -> None:
    for key, value in values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def _temporary_view_names(spark: SparkSession) -> set[str]:
    return {
        view.viewName for view in spark.sql("SHOW VIEWS").collect() if view.isTemporary
    }


def _temporary_function_names(spark: SparkSession) -> set[str]:
    return {
        f"`{name}`"
        for (name,) in spark.sql("SHOW USER FUNCTIONS").collect()
        if "." not in name
    }
