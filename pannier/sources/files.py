"""Select files by glob pattern and read them with an explicit schema and lossless format options."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, substr, url_decode

from pannier.frames import Schema
from pannier.sources.storage import StoragePath
from pannier.workspace import unique_name

Options = Mapping[str, str | int | bool]

# RFC 4180 quoting with a header line. Spark's defaults trim whitespace and escape quotes with a backslash.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark writes timestamps with millisecond precision by default. Reading microseconds needs no extra options.
_MICROSECOND_TIMES = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}

_WRITE_OPTIONS = {
    "csv": _CSV_DIALECT | _MICROSECOND_TIMES | {"lineSep": "\n"},
    "json": _MICROSECOND_TIMES,
}

# Unless enforceSchema is disabled, Spark skips each file's header line without validating it.
_CSV_CHECKS = {"mode": "FAILFAST", "enforceSchema": False}

_READ_OPTIONS = {
    # Nulls are written as empty fields and empty strings as "". The reader treats any field equal to nullValue as
    # null, quoted or not, so distinguishing the two requires a nullValue that never appears in the data.
    "csv": _CSV_DIALECT
    | _CSV_CHECKS
    | {"multiLine": True, "nullValue": unique_name("null")},
    "json": {"mode": "FAILFAST"},
    "text": {"lineSep": "\n"},
}


def write_options(fmt: str, options: Options | None = None) -> dict:
    """Return lossless write options for ``fmt``, with ``options`` taking precedence."""
    return {**_WRITE_OPTIONS.get(fmt, {}), **(options or {})}


def read_options(fmt: str, options: Options | None = None) -> dict:
    """Return read options that match ``write_options`` and fail on malformed data. ``options`` take precedence."""
    return {**_READ_OPTIONS.get(fmt, {}), **(options or {})}


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


@dataclass(frozen=True)
class FileGlob:
    """The set of files matching a glob pattern such as ``/drops/*/*.*``.

    Matching directories are included recursively. A file's *name* is its path relative to the pattern's *base*, the
    last directory before any wildcard. Names with a segment starting with a dot or an underscore are excluded, as
    these mark in-progress uploads and metadata files.
    """

    spark: SparkSession
    pattern: str

    @property
    def base(self) -> StoragePath:
        literal_prefix = re.split(r"[*?\[{]", self.pattern.rstrip("/"))[0]
        return StoragePath(
            self.spark, literal_prefix[: literal_prefix.rfind("/") + 1] or "."
        )

    def names(self) -> list[str]:
        """List the matching files. Large listings are distributed across the executors."""
        if not StoragePath(self.spark, self.pattern).has_match():
            return []
        # Pass the pattern twice: Spark first tries a single path literally and logs a stack trace if it doesn't exist.
        listing = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load([self.pattern] * 2)
        )
        base = _strip_scheme(str(self.base)).rstrip("/")
        names = {
            _strip_scheme(unquote(uri))[len(base) + 1 :] for uri in listing.inputFiles()
        }
        return sorted(name for name in names if not re.search("(^|/)[._]", name))

    def name_column(self) -> Column:
        """Return a column with each row's source file name, for use in a scan of these files."""
        return url_decode(
            replace(substr(self._path_below_base(), lit(2)), lit("+"), lit("%2B"))
        )

    def read(
        self,
        schema: Schema,
        fmt: str,
        options: Options | None = None,
        names: list[str] | None = None,
    ) -> DataFrame:
        """Read the files listed in ``names``, or all matching files by default."""
        reader = self._configured(self.spark.read, schema, fmt, options)
        if names is None:
            return self._without_hidden(reader.load(self.pattern))
        base = str(self.base)
        return reader.load([escape_glob(f"{base}/{name}") for name in names])

    def read_stream(
        self, schema: Schema, fmt: str, options: Options | None = None
    ) -> DataFrame:
        """Read the matching files as a stream, processing each path once."""
        # By default the file source ignores files more than a week older than the latest file it has seen.
        options = {"maxFileAge": "36500d", **(options or {})}
        return self._without_hidden(
            self._configured(self.spark.readStream, schema, fmt, options).load(
                self.pattern
            )
        )

    @staticmethod
    def _configured(reader, schema: Schema, fmt: str, options: Options | None):
        return (
            reader.format(fmt)
            .schema(schema)
            .options(**read_options(fmt, options), recursiveFileLookup=True)
        )

    def _path_below_base(self) -> Column:
        return substr(
            col("_metadata.file_path"), lit(len(self.base.as_uri().rstrip("/")) + 1)
        )

    def _without_hidden(self, df: DataFrame) -> DataFrame:
        # Spark skips hidden files automatically, but not files inside a hidden directory matched by the pattern.
        relative_path = self._path_below_base()
        return df.where(~relative_path.contains("/.") & ~relative_path.contains("/_"))


def _strip_scheme(path: str) -> str:
    return re.sub("^[^/]*:(//[^/]*)?", "", path)
