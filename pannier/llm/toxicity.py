"""Score texts for toxicity by compression distance.

A toxic document is mostly non-toxic text, so a dictionary trained on whole documents would discriminate poorly. The
toxic dictionary is instead trained on *toxic windows*: word n-grams from toxic documents that rarely occur in non-toxic
ones. Window stems can also be selected, so an insult seen with a few suffixes generalizes to all the others.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from pannier.frames import create_small_df
from pannier.llm.arrays import RollingHash, get_parent_indices
from pannier.llm.components import find_component_roots
from pannier.llm.compression import (
    STEM_BYTES,
    STEM_MARK,
    DictionaryPair,
    train_dictionary,
    extract_windows,
    with_stems,
)
from pannier.llm.near_duplicates import SimilarityConfig
from pannier.llm.training import Calibration, sample_labelled_documents
from pannier.llm.words import split_into_blocks
from pannier.workspace import materialize

# Calibration uses out-of-fold scores: each example is scored with a toxic dictionary trained on the other folds.
NUM_FOLDS = 4

# Sentinel fold that contains no examples. The final dictionary holds it out, and so trains on all of them.
NO_FOLD = NUM_FOLDS

# Maximum number of windows used to train the non-toxic dictionary, and maximum length of any window.
ORDINARY_WINDOWS = 12_000
LONGEST_WINDOW_BYTES = 256

# Page size for collecting candidate windows to the driver. This bounds memory and does not affect the result.
SUSPECTS_PER_FETCH = 5_000

# Minimum matching signature bands for near-duplicates. Eight are expected at similarity 0.8, fewer than one at 0.5.
MIN_SHARED_BANDS = 4

# Thresholds for a toxic window: the minimum ratio of toxic to non-toxic occurrences, and an upper bound on the
# expected number of equally frequent windows that would be as strongly associated with toxicity by chance.
LEAST_ODDS, MOST_CHANCE_CUES = 4, 0.5

# Number of selected windows needed to cover a toxic document, and the minimum fraction of a candidate's documents that
# must still be uncovered. This excludes the harmless words of a heavily duplicated toxic document.
CUES_PER_DOCUMENT, LEAST_NOVELTY = 6, 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A pair of compression dictionaries and the calibration that maps their raw score to a probability."""

    dictionaries: DictionaryPair
    calibration: Calibration

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return self.calibration(self.dictionaries.suspicion(texts))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_examples: int = 12_000,
    window_words: int = 1,
) -> ToxicityModel:
    """Train on the full text of up to ``max_examples`` labelled documents (see ``sample_labelled_documents``).

    Text is the only feature. Near-duplicates with the same label count as one example with the union of their windows.
    Wider windows capture abusive phrases but dilute the signal from single words. If all labels are the same, the model
    always predicts that label. With no labels, it predicts non-toxic for every text.
    """
    sample = (
        sample_labelled_documents(docs, labels, label_column, max_examples)
        .groupBy("text")
        .agg(F.max("label"))
    )
    examples = _group_near_duplicates(
        materialize(
            sample.toDF("text", "label").withColumn("example", xxhash64("text"))
        )
    )
    window_counts = materialize(
        _count_occurrences(_extract_window_occurrences(examples, window_words))
    )
    candidates = materialize(
        _rank_toxic_candidates(
            _extract_window_occurrences(examples.where("label = 1"), window_words),
            window_counts,
        )
    )
    top_non_toxic = (
        window_counts.where("ordinary > 0")
        .orderBy(desc("ordinary"), "window")
        .limit(ORDINARY_WINDOWS)
    )
    common_windows = top_non_toxic.select("window").toArrow()["window"].to_pylist()

    def train_dictionary_pair(toxic_windows: set[bytes]) -> DictionaryPair:
        non_toxic_windows = [
            window for window in common_windows if window not in toxic_windows
        ]
        return DictionaryPair(
            train_dictionary(sorted(toxic_windows)),
            train_dictionary(non_toxic_windows),
            window_words,
        )

    fold_dictionaries = list(
        map(train_dictionary_pair, _select_toxic_windows(candidates))
    )

    def score_out_of_fold(texts: pa.Array, example_ids: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        folds = example_ids.to_numpy() % NUM_FOLDS
        for fold in np.unique(folds):
            scores[folds == fold] = fold_dictionaries[fold].suspicion(
                texts.filter(folds == fold)
            )
        return pa.array(scores)

    scored = examples.withColumn(
        "score", arrow_udf(score_out_of_fold, "DOUBLE")("text", "example")
    )
    scored = scored.select("example", "label", "score").toArrow().to_pandas()
    scored = scored.groupby(["example", "label"], as_index=False).median()
    calibration = Calibration.isotonic(
        scored["score"].to_numpy(), scored["label"].to_numpy(), 0.0
    )
    return ToxicityModel(fold_dictionaries[NO_FOLD], calibration)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, column: str = "score"
) -> DataFrame:
    """Set ``column`` to the probability that each row's text is toxic, without a shuffle.

    Every window is compared, so a few abusive words have the same effect regardless of position or text length. Null
    text is scored as empty, and identical texts get identical scores. Other columns are unchanged, including nulls.
    """
    return docs.withColumn(
        column,
        arrow_udf(lambda texts: pa.array(model.probabilities(texts)), "DOUBLE")("text"),
    )


def _group_near_duplicates(examples: DataFrame) -> DataFrame:
    """Assign near-duplicates their group's minimum ``example`` ID so they share a fold, and flag them as ``copied``."""
    similarity = SimilarityConfig()

    def compute_band_keys(texts: pa.Array) -> pa.Array:
        hasher = RollingHash()
        bands = (
            similarity.band_keys(similarity.bags(texts[block], hasher))
            for block in split_into_blocks(texts)
        )
        return pa.array([keys for block_keys in bands for keys in block_keys])

    sketches = (
        examples.select(
            "example", arrow_udf(compute_band_keys, "ARRAY<BIGINT>")("text")
        )
        .toArrow()
        .sort_by("example")
    )
    example_ids = sketches[0].to_numpy()
    row_indices = np.arange(len(sketches))
    bands = np.array(sketches[1].to_pylist(), np.int64).reshape(-1, similarity.bands)
    representatives = []
    for band in bands.T:
        _, first_idx, bucket = np.unique(band, return_index=True, return_inverse=True)
        representatives.append(
            np.where(
                (bands == bands[first_idx[bucket]]).sum(axis=1) >= MIN_SHARED_BANDS,
                first_idx[bucket],
                row_indices,
            )
        )
    roots = find_component_roots(
        np.tile(row_indices, similarity.bands),
        np.concatenate(representatives),
        len(row_indices),
    )
    duplicates = np.column_stack([example_ids, example_ids[roots]])[
        np.bincount(roots)[roots] > 1
    ]
    duplicates = create_small_df(
        examples.sparkSession,
        map(tuple, duplicates.tolist()),
        "example BIGINT, lowest BIGINT",
    )
    joined = examples.join(broadcast(duplicates), "example", "left")
    return joined.selectExpr(
        "coalesce(lowest, example) AS example",
        "label",
        "text",
        "lowest IS NOT NULL AS copied",
    )


def _extract_window_occurrences(examples: DataFrame, window_words: int) -> DataFrame:
    """Return one row per distinct window in each example, plus one row per stem of each of those windows."""

    def explode_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[block]
            for batch in batches
            for block in split_into_blocks(batch["text"])
        ):
            windows, counts = extract_windows(rows["text"], window_words)
            encoded = windows.dictionary_encode()
            row_idx, window_idx = np.divmod(
                np.unique(
                    get_parent_indices(counts) << 32 | encoded.indices.to_numpy()
                ),
                1 << 32,
            )
            terms, origin_idx = with_stems(
                encoded.dictionary.take(window_idx).cast(pa.binary())
            )
            example_rows = rows.drop_columns("text").take(row_idx[origin_idx])
            yield example_rows.append_column("window", terms).append_column(
                "origin", terms.take(origin_idx)
            )

    schema = "example BIGINT, label INT, window BINARY, origin BINARY"
    singleton_windows, duplicate_windows = (
        examples.where(condition)
        .select("example", "label", "text")
        .mapInArrow(explode_windows, schema)
        for condition in ("NOT copied", "copied")
    )
    return (
        singleton_windows.union(duplicate_windows.distinct())
        .drop("origin")
        .where(F.length("window") <= LONGEST_WINDOW_BYTES)
    )


def _count_occurrences(occurrences: DataFrame) -> DataFrame:
    """Count ``toxic`` and ``ordinary`` occurrences of each repeated window, in total and ``outside`` each fold."""

    def count_excluding_fold(fold: int) -> Column:
        toxic_count, non_toxic_count = (
            count_if((col("label") == label) & (pmod("example", NUM_FOLDS) != fold))
            for label in (1, 0)
        )
        return struct(
            lit(fold).alias("left_out"),
            toxic_count.alias("toxic"),
            non_toxic_count.alias("ordinary"),
        )

    window_counts = occurrences.groupBy("window").agg(
        array(*map(count_excluding_fold, range(NO_FOLD + 1))).alias("outside")
    )
    totals = {name: col("outside")[NO_FOLD][name] for name in ("toxic", "ordinary")}
    return window_counts.withColumns(totals).where("toxic + ordinary > 1")


def _rank_toxic_candidates(
    toxic_occurrences: DataFrame, window_counts: DataFrame
) -> DataFrame:
    """Rank windows significantly associated with toxicity, excluding fold ``left_out``. A lower ``rank`` is better.

    ``holders`` lists a toxic example's ID once for each of its distinct windows that matches the candidate.
    """
    histogram = (
        window_counts.groupBy(expr("toxic + ordinary"))
        .agg(count("*"), F.sum("toxic"))
        .collect()
    )
    toxic_rate = sum(toxic_count for *_, toxic_count in histogram) / max(
        sum(frequency * n for frequency, n, _ in histogram), 1
    )
    windows_by_frequency = {
        frequency: num_windows for frequency, num_windows, _ in histogram
    }

    def is_significant(toxic_count: int, non_toxic_count: int) -> bool:
        num_combinations = windows_by_frequency.get(
            toxic_count + non_toxic_count, 1
        ) * math.comb(toxic_count + non_toxic_count, toxic_count)
        return math.log(num_combinations) + toxic_count * math.log(
            toxic_rate
        ) < math.log(MOST_CHANCE_CUES)

    def filter_significant(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                list(
                    map(
                        is_significant,
                        batch["toxic"].to_pylist(),
                        batch["ordinary"].to_pylist(),
                    )
                )
            )

    candidates = _drop_redundant_stems(window_counts.where("toxic > 1")).select(
        "window", inline("outside")
    )
    candidates = candidates.where(f"toxic >= greatest({LEAST_ODDS} * ordinary, 2)")
    significant = materialize(
        candidates.mapInArrow(filter_significant, candidates.schema)
    )
    matched = toxic_occurrences.join(significant, "window").where(
        f"pmod(example, {NUM_FOLDS}) <> left_out"
    )
    matched = matched.groupBy(
        expr("-toxic / sqrt(ordinary + 1)").alias("rank"), "window", "left_out"
    )
    return matched.agg(collect_list("example").alias("holders")).where(
        "array_min(holders) < array_max(holders)"
    )


def _drop_redundant_stems(window_counts: DataFrame) -> DataFrame:
    """Drop stems with only one continuation in toxic examples, since they would only add false positives."""
    window, marker = col("window"), lit(STEM_MARK)
    length = F.length(window) - (substring(window, -1, 1) == marker).cast("int")
    stems = array(
        *(
            when(length > size, concat(substring(window, 1, size), marker))
            for size in STEM_BYTES
        )
    )
    continuation_counts = window_counts.select(
        explode(array_compact(stems)).alias("window"), "toxic"
    )
    return window_counts.join(continuation_counts, ["window", "toxic"], "left_anti")


def _select_toxic_windows(candidates: DataFrame) -> list[set[bytes]]:
    """Select windows by greedy set cover of the toxic examples outside each fold, best-ranked candidates first.

    Coverage never decreases, so later pages can safely filter out candidates with too few uncovered examples.
    """
    selected_by_fold = [set() for _ in range(NO_FOLD + 1)]
    coverage = Counter()

    def adds_coverage(held_out_fold: int, example_ids: list[int]) -> bool:
        num_uncovered = sum(
            coverage[held_out_fold, example_id] < CUES_PER_DOCUMENT
            for example_id in example_ids
        )
        return num_uncovered >= LEAST_NOVELTY * len(example_ids)

    def adds_coverage_batch(folds: pa.Array, example_id_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(adds_coverage, folds.to_pylist(), example_id_lists.to_pylist()),
            pa.bool_(),
        )

    sort_columns = ("rank", "window", "left_out")
    remaining = candidates
    while True:
        page = remaining.orderBy(*sort_columns).limit(SUSPECTS_PER_FETCH).collect()
        for _, window, held_out_fold, example_ids in page:
            if adds_coverage(held_out_fold, example_ids):
                selected_by_fold[held_out_fold].add(bytes(window))
                coverage.update(
                    (held_out_fold, example_id) for example_id in example_ids
                )
        if len(page) < SUSPECTS_PER_FETCH:
            return selected_by_fold
        is_after_page = struct(*sort_columns) > struct(
            *(lit(page[-1][name]).alias(name) for name in sort_columns)
        )
        remaining = candidates.where(
            is_after_page
            & arrow_udf(adds_coverage_batch, "BOOLEAN")("left_out", "holders")
        )
