"""Small synthetic test corpora generated from random syllables."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from pannier.frames import create_small_df

SYLLABLES = "ba be di do fa gu ha ke la li mo na ne pi ra re sa su ta ti vo we".split()

# Column names that the operators use for intermediate and output columns.
CLASHING_NAMES = """
    row key count place lines firsts covered path leaf identity draws tokens epoch rank bucket position shard slot
    digest size leader class_id kept label score secrets fingerprint removed_lines _salt
""".split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng: random.Random, word_count: int) -> str:
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"])
        for word in words(rng, word_count)
    ).strip()


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_small_df(spark, rows, "doc_id BIGINT, text STRING").coalesce(3)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge cases: null, empty, blank, short and very long texts; null, extreme and duplicate IDs; duplicate rows."""
    rng = random.Random(0)
    duplicate_text = random_text(rng, 60)
    texts = [
        None,
        "",
        " \n\t\n\n",
        "x",
        "é🚲\0漢字 <|endoftext|>   y\r\n",
        random_text(rng, 60_000),
        duplicate_text,
        duplicate_text,
    ]
    id_edge_cases = [
        (None, random_text(rng, 30)),
        (None, None),
        (-(2**63), random_text(rng, 9)),
        (2**63 - 1, random_text(rng, 9)),
    ]
    return [
        *enumerate(texts),
        (7, duplicate_text),
        (7, duplicate_text),
        (3, random_text(rng, 40)),
        *id_edge_cases,
    ]


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add columns that collide with operator column names, a dotted column name, and a map, which Spark cannot hash."""
    extra_columns = {name: lit("mine") for name in [*CLASHING_NAMES, "a.b"]}
    return docs.withColumns(extra_columns | {"tags": create_map(lit("k"), lit(1))})


def assert_input_columns_preserved(rows: list, *overwritten_columns: str) -> None:
    for row in rows:
        assert {
            row[name]
            for name in [*CLASHING_NAMES, "a.b"]
            if name not in overwritten_columns
        } == {"mine"}
        assert row.tags == {"k": 1}
