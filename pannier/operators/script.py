"""Run a file of SQL statements.

Spark can run a whole script between ``BEGIN`` and ``END``, but it then collects every query result to the driver and
rejects ``SET key=value``. Scripts are therefore split on semicolons and submitted one statement at a time.
"""

import logging
import re
from collections.abc import Mapping
from contextlib import nullcontext
from importlib.resources.abc import Traversable
from pathlib import Path
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pannier.session import (
    Settings,
    current_database,
    settings,
    settings_undone,
    temporary_functions_undone,
    temporary_views,
)
from pannier.sources.storage import StoragePath
from pannier.workspace import checkpoint_rows

log = logging.getLogger(__name__)

ScriptPath = str | Traversable

# Semicolons don't terminate a statement inside comments, raw strings, string literals or quoted identifiers.
_COMMENT_OR_QUOTED = re.compile(
    r"""(?P<comment> --[^\n]* | /\* )
      | \b[rR]'[^']*' | \b[rR]"[^"]*"
      | '(?:\\.|[^'\\])*' | "(?:\\.|[^"\\])*"
      | `[^`]*`""",
    re.DOTALL | re.VERBOSE,
)
_COMMENT_BRACKET = re.compile(r"/\*|\*/")

_SETTINGS_CHANGING_KEYWORDS = ("SET", "RESET", "EXECUTE", "BEGIN")


class Statement(NamedTuple):
    """A SQL statement with its starting line number and uppercased leading keyword."""

    text: str
    line: int
    keyword: str


class ScriptFailed(Exception):
    """Raised when a statement fails. Earlier statements are not rolled back, and later ones are not run."""

    def __init__(self, path: ScriptPath, statement: Statement, cause: Exception):
        super().__init__(f"{path}, line {statement.line}: {cause}")
        self.statement = statement


def run_sql_script(
    spark: SparkSession,
    path: ScriptPath,
    args: Mapping[str, Any] | None = None,
    conf: Settings | None = None,
    database: str | None = None,
    views: Mapping[str, DataFrame] | None = None,
    keep_result: bool = True,
) -> DataFrame:
    """Run the statements of the script at ``path`` in order, stopping at the first failure.

    Args:
        path: A local file, or a URI on a file system that Spark supports.
        args: Values for ``:name`` and ``IDENTIFIER(:name)``. They are bound as parameters and never parsed as SQL.
        conf: Settings applied while the script runs; also available through ``${name}`` substitution.
        database: The database to start in.
        views: DataFrames to expose to the script as temporary views.
        keep_result: If false, even the final query runs eagerly to surface errors, and its result is discarded.

    Returns:
        The last result set as a distributed DataFrame, or a DataFrame with no columns if there is no result set.

    The caller's settings, current database and temporary views and functions are restored, even after a failure.
    """
    statements = split_statements(_read_script(spark, path))
    changes_settings = any(
        statement.keyword in _SETTINGS_CHANGING_KEYWORDS for statement in statements
    )
    has_functions = any(
        "FUNCTION" in statement.text.upper() for statement in statements
    )
    result = spark.range(0).select()
    with (
        settings_undone(spark) if changes_settings else nullcontext(),
        temporary_functions_undone(spark) if has_functions else nullcontext(),
        settings(spark, conf),
        temporary_views(spark, views),
        current_database(spark, database),
    ):
        for position, statement in enumerate(statements, start=1):
            log.info("%s: running statement %d of %d", path, position, len(statements))
            remaining = statements[position:]
            try:
                df = spark.sql(statement.text, dict(args or {}))
                if not df.columns or statement.keyword == "SET":
                    continue
                # Commands run eagerly, but queries are lazy. A query whose result won't be returned runs only to
                # surface errors. Checkpoint the result if later statements or restored settings could change it.
                if not keep_result or any(
                    other.keyword == "SELECT" for other in remaining
                ):
                    df.write.format("noop").mode("append").save()
                else:
                    result = (
                        checkpoint_rows(df)
                        if remaining or conf or changes_settings
                        else df
                    )
            except Exception as cause:
                raise ScriptFailed(path, statement, cause) from cause
    return result


def split_statements(script: str) -> list[Statement]:
    """Split a script on semicolons outside comments and quotes. A script that starts with ``BEGIN`` is not split."""
    masked = _mask_comments_and_quotes(script)
    pattern = (
        r"\S.*"
        if re.match(r"\s*(\w+:\s*)?BEGIN\b", masked, re.IGNORECASE)
        else r"[^;\s][^;]*"
    )
    return [
        Statement(
            text=script[match.start() : match.start() + len(match[0].rstrip())],
            line=1 + script.count("\n", 0, match.start()),
            keyword=re.match(r"\W*(?:\w+:\s*)?(\w*)", match[0])[1].upper(),
        )
        for match in re.finditer(pattern, masked, re.DOTALL)
    ]


def _mask_comments_and_quotes(script: str) -> str:
    """Replace comments with spaces and quoted text with ``?``, preserving character offsets."""
    parts, position = [], 0
    while match := _COMMENT_OR_QUOTED.search(script, position):
        end = (
            _find_comment_end(script, match.start())
            if match[0] == "/*"
            else match.end()
        )
        parts += script[position : match.start()], (
            " " if match["comment"] else "?"
        ) * (end - match.start())
        position = end
    return "".join(parts) + script[position:]


def _find_comment_end(script: str, start: int) -> int:
    depth = 0
    for delimiter in _COMMENT_BRACKET.finditer(script, start):
        depth += 1 if delimiter[0] == "/*" else -1
        if depth == 0:
            return delimiter.end()
    raise ValueError("The script has a comment that is never closed.")


def _read_script(spark: SparkSession, path: ScriptPath) -> str:
    if re.match(r"\w+:/", str(path)):
        return StoragePath(spark, str(path)).read_text().replace("\r\n", "\n")
    return (Path(path) if isinstance(path, str) else path).read_text(
        encoding="utf-8-sig"
    )
