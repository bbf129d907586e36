"""Incrementally export the rows added to a table since the last watermark."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get_json_object, lit, struct, to_json, when

from pannier.operators.audit import find_missing_rows
from pannier.sources.files import write_options
from pannier.sources.storage import StoragePath
from pannier.sources.stores import Table


def transfer_new_rows(
    df: DataFrame, sink: Table, cursor_col: str, state_folder: str
) -> bool:
    """Append to ``sink`` the rows whose ``cursor_col`` is above the last watermark, and return whether there were any.

    ``cursor_col`` must be non-null and greater in later rows, such as an arrival timestamp. Each run writes two marker
    files to ``state_folder``: ``.begun`` before appending, and ``.done`` with the watermark afterwards. A run that
    finds the first without the second reconciles against the sink and appends only the missing rows, so an interruption
    at any point neither loses nor duplicates a row. Other runs don't shuffle and don't read the sink's rows.
    """
    spark = df.sparkSession
    state_path = StoragePath(spark, state_folder)
    completed_runs = max(
        (
            int(entry.name[:-5])
            for entry in state_path.entries()
            if entry.name.endswith(".done")
        ),
        default=0,
    )
    is_new = lit(True)
    if completed_runs:
        is_new = col(cursor_col) > _parse_watermark(
            df, cursor_col, (state_path / f"{completed_runs}.done").read_text()
        )

    # Serialize the watermark as JSON to avoid Python's time zone conversions.
    max_cursor = F.max(cursor_col)
    max_cursor_json = to_json(
        struct(max_cursor.alias(cursor_col)), write_options("json")
    )
    watermark = (
        df.where(is_new)
        .select(when(max_cursor.isNotNull(), max_cursor_json))
        .first()[0]
    )
    if watermark is None:
        return False

    pending_df = df.where(
        is_new & (col(cursor_col) <= _parse_watermark(df, cursor_col, watermark))
    )
    start_marker = state_path / f"{completed_runs + 1}.begun"
    if not start_marker.exists():
        start_marker.write_text(watermark)
    elif sink.exists(spark):
        pending_df = find_missing_rows(pending_df, sink.read(spark).where(is_new))
    sink.write(pending_df, "append")
    (state_path / f"{completed_runs + 1}.done").write_text(watermark)
    return True


def _parse_watermark(df: DataFrame, cursor_col: str, watermark: str) -> Column:
    return get_json_object(lit(watermark), f"$.{cursor_col}").cast(
        df.schema[cursor_col].dataType
    )
