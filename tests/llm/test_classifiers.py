"""Tests for the quality and toxicity classifiers, including accuracy on held-out documents."""

import random
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import count_distinct

from pannier.frames import create_small_df
from pannier.llm.compression import (
    DictionaryPair,
    train_dictionary,
    extract_windows,
    with_stems,
)
from pannier.llm.quality import (
    FourierFeatures,
    filter_by_quality,
    score_quality,
    train_quality_model,
)
from pannier.llm.queries import (
    QUALITY_HELD_OUT,
    TOXICITY_HELD_OUT,
    quality_scores,
    toxicity_scores,
)
from pannier.llm.text_statistics import STATISTICS, compute_text_statistics
from pannier.llm.toxicity import score_toxicity, train_toxicity_model
from pannier.llm.training import Calibration, sample_labelled_documents
from tests.llm.corpora import (
    assert_input_columns_preserved,
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
    words,
)
from tests.support import physical_plan

LABELS = "doc_id BIGINT, quality INT, toxic INT"

# Synthetic insults used as the toxic vocabulary.
INSULTS = ["grumpfish", "snozzwank", "blorkhead", "twerpling"]

CLASSIFIERS = {
    "quality": (train_quality_model, score_quality),
    "toxic": (train_toxicity_model, score_toxicity),
}


def make_labeled_example(rng, index):
    """Return (text, quality, toxic). Every third text is corrupted, and every fifth contains synthetic insults."""
    tokens, is_good, is_toxic = (
        random_text(rng, rng.randint(40, 200)).split(" "),
        index % 3 != 0,
        index % 5 == 0,
    )
    if not is_good:
        tokens = rng.choice(
            [[word.upper() + "!!" for word in tokens], sorted(tokens[:6] * 20)]
        )
    for insult in rng.sample(INSULTS, 2) if is_toxic else []:
        tokens.insert(rng.randrange(len(tokens)), insult)
    return " ".join(tokens), int(is_good), int(is_toxic)


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)
    return [make_labeled_example(rng, index) for index in range(500)]


@pytest.fixture(scope="module")
def models(spark, examples):
    docs = with_clashing_columns(
        documents(
            spark,
            [*((n + 10, e[0]) for n, e in enumerate(examples)), *edge_case_rows()],
        )
    )
    labels = [(n + 10, *e[1:]) for n, e in enumerate(examples[:300])] + [
        (0, 0, 0),
        (7, None, None),
        (None, 1, 1),
    ]
    return {
        name: train(docs, create_small_df(spark, labels, LABELS))
        for name, (train, _) in CLASSIFIERS.items()
    }


def test_isotonic_calibration_matches_max_min_formula():
    rng = np.random.default_rng(0)
    scores = rng.integers(0, 15, 200).astype(float)
    labels = rng.random(200) < scores / 15
    levels = np.unique(scores)

    def mean_label(low, high):
        return labels[(scores >= low) & (scores <= high)].mean()

    expected = [
        max(
            min(mean_label(a, b) for b in levels[levels >= x])
            for a in levels[levels <= x]
        )
        for x in levels
    ]
    assert Calibration.isotonic(scores, labels, 0.5)(levels) == pytest.approx(expected)


def test_sampling_limits_size_and_resolves_conflicting_labels(spark):
    docs = documents(
        spark, [(1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels = create_small_df(
        spark,
        [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (9, 1), (None, 1)],
        "doc_id BIGINT, y INT",
    )
    assert sorted(sample_labelled_documents(docs, labels, "y", 10).collect()) == [
        (1, 1, "b"),
        (2, 0, ""),
    ]
    assert sample_labelled_documents(docs, labels, "y", 1).count() == 1


def test_text_statistics_match_hand_computed_values():
    rows = compute_text_statistics(
        pa.array([None, "go go GO!\ngo go GO!\nextraordinarily", ""])
    )
    actual = dict(zip(STATISTICS, rows[1], strict=True))
    expected = {
        "upper_case": 4 / 36,
        "stutters": 2 / 7,
        "repeated_words": 4 / 7,
        "commonest_word": 3 / 7,
    }
    expected |= {
        "long_words": 1 / 7,
        "repeated_lines": 1 / 3,
        "repeated_trigrams": 1 / 5,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not rows[0].any() and not rows[2].any()


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 5))
    features = FourierFeatures.draw(np.zeros(5), np.ones(5), 20_000, 2.0, seed=1)(
        points
    )[:, :-1]
    assert features @ features.T == pytest.approx(
        np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8), abs=0.03
    )


def test_window_scores_favor_matching_dictionary():
    windows, counts = extract_windows(
        pa.array(["You BLORKHEAD, good morning!", None, "Élan"]), 2
    )
    assert windows.to_pylist() == [
        b"you blorkhead",
        b"blorkhead good",
        b"good morning",
        "élan".encode(),
    ]
    assert counts.tolist() == [3, 0, 1]
    dictionaries = DictionaryPair(
        train_dictionary([b"you blorkhead"]), train_dictionary([b"good morning"]), 2
    )
    toxic_score, _, clean_score, unseen_score = dictionaries.leanings(
        windows.to_pylist()
    )
    assert toxic_score > 0.5 and clean_score < -0.5 and unseen_score == 0


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_held_out_examples_are_classified_accurately(models, examples, name):
    texts, *labels = zip(*examples[300:], strict=True)
    predicted = models[name].probabilities(pa.array(texts)) >= 0.3
    assert (predicted == labels[name == "toxic"]).mean() >= 0.98


def test_stems_are_added_only_when_shorter_than_window():
    forms, window_indices = with_stems(
        extract_windows(pa.array(["a bike pedals"]), 1)[0]
    )
    assert forms.to_pylist() == [
        b"a",
        b"bike",
        b"pedals",
        b"peda-",
        b"pedal-",
    ] and window_indices.tolist() == [0, 1, 2, 2, 2]


def test_stems_are_learned_only_from_insults_with_varying_suffixes(spark):
    """Train on three synthetic insults: one with a random suffix on each occurrence and two with fixed forms."""
    rng = random.Random(3)
    inflected = [
        " ".join("zorgul" + suffix for suffix in words(rng, 3)) for _ in range(20)
    ]
    endings = [*inflected, *["grumpfish twerpling"] * 20, *[""] * 160]
    docs = documents(
        spark,
        [(n, f"{random_text(rng, 80)} {ending}") for n, ending in enumerate(endings)],
    )
    model = train_toxicity_model(
        docs, create_small_df(spark, [(n, 1, int(n < 40)) for n in range(200)], LABELS)
    )
    unseen_suffix_score, shared_prefix_score = model.probabilities(
        pa.array(["zorgulox zorgulyx", "grumble twerks"])
    )
    assert unseen_suffix_score > 0.9 and shared_prefix_score < 0.1


def test_near_duplicates_of_long_toxic_text_do_not_dominate_training(spark, examples):
    """The long text consists of random letters, and its near-duplicates make up a third of the training rows."""
    rng = random.Random(4)
    benign_words = [
        "".join(rng.choices(string.ascii_lowercase, k=10)) for _ in range(800)
    ]
    rows = [(text, toxic) for text, _, toxic in examples[:200]] + [
        (f"{' '.join(benign_words)} {n}", 1) for n in range(100)
    ]
    labels = create_small_df(
        spark, [(n, 1, toxic) for n, (_, toxic) in enumerate(rows)], LABELS
    )
    model = train_toxicity_model(
        documents(spark, enumerate(text for text, _ in rows)), labels
    )
    toxic_score, *clean_scores = model.probabilities(
        pa.array(
            ["grumpfish twerpling", " ".join(benign_words[:50]), random_text(rng, 80)]
        )
    )
    assert toxic_score > 0.9 and max(clean_scores) < 0.1


def test_dictionaries_are_independent_of_fetch_size(spark, examples, monkeypatch):
    docs = documents(spark, [(n, e[0]) for n, e in enumerate(examples[:100])])
    labels = create_small_df(
        spark, [(n, *e[1:]) for n, e in enumerate(examples[:100])], LABELS
    )
    baseline = train_toxicity_model(docs, labels).dictionaries
    monkeypatch.setattr("pannier.llm.toxicity.SUSPECTS_PER_FETCH", 7)
    assert train_toxicity_model(docs, labels).dictionaries == baseline
    assert all(insult.encode() in baseline.toxic for insult in INSULTS)


def test_repeated_insult_doubles_raw_score():
    dictionaries = DictionaryPair(
        train_dictionary([b"blorkhead"]), train_dictionary([b"morning"]), 1
    )
    single_score, repeated_score, null_score = dictionaries.suspicion(
        pa.array(["morning, blorkhead", "blorkhead, you blorkhead", None])
    )
    assert repeated_score == 2 * single_score > null_score == 0


def test_detects_insults_at_end_of_long_text(models):
    long_text = " ".join(words(random.Random(2), 50_000))
    clean_score, toxic_score = models["toxic"].probabilities(
        pa.array([long_text, f"{long_text} Grumpfish, twerpling!"])
    )
    assert clean_score < 0.1 and toxic_score > 0.9


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_edge_case_rows_are_scored_by_text_only_without_shuffle(spark, models, name):
    scored = CLASSIFIERS[name][1](
        with_clashing_columns(documents(spark, edge_case_rows())), models[name]
    )
    rows = scored.collect()
    assert [
        (row.doc_id, row.text) for row in rows
    ] == edge_case_rows() and "Exchange" not in physical_plan(scored)
    assert all(0 <= row.score <= 1 for row in rows)
    assert len({(row.text or "", row.score) for row in rows}) == len(
        {row.text or "" for row in rows}
    )
    assert_input_columns_preserved(rows, "score")


def test_quality_filter_keeps_good_documents_unchanged(spark, models, examples):
    rows = [(doc_id, examples[doc_id][0]) for doc_id in range(300, 330)]
    filtered_rows = filter_by_quality(
        documents(spark, rows), models["quality"], 0.3
    ).collect()
    assert filtered_rows == [row for row in rows if row[0] % 3]


@pytest.mark.parametrize(("name", "default"), [("quality", 1), ("toxic", 0)])
def test_score_is_constant_with_no_labels_or_single_class(spark, name, default):
    train, score = CLASSIFIERS[name]
    empty_docs = documents(spark, [])
    docs = documents(spark, [(1, "some words"), (2, None)])
    default_model = train(empty_docs, create_small_df(spark, [], LABELS))
    assert score(empty_docs, default_model).collect() == []
    assert {row.score for row in score(docs, default_model).collect()} == {default}
    single_class_model = train(docs, create_small_df(spark, [(1, 0, 1)], LABELS))
    assert set(single_class_model.probabilities(pa.array(["other words", ""]))) == {
        1 - default
    }


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "least_f1"),
    [(quality_scores, "quality", 5, 0, 0.97), (toxicity_scores, "toxic", 4, 2, 0.9)],
)
def test_queries_meet_minimum_f1_on_held_out_documents(
    spark, data_dir, query, label, folds, fold, least_f1
):
    scored = query(spark, str(data_dir / "sf0.1")).toPandas()
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % folds == fold for doc_id in scored.doc_id
    ]
    held_out = scored[scored.held_out].merge(
        spark.read.parquet(str(data_dir / "sf0.1/labels.parquet")).toPandas()
    )
    assert (
        2
        * (held_out.predicted * held_out[label]).sum()
        / (held_out.predicted + held_out[label]).sum()
        >= least_f1
    )


@pytest.mark.parametrize(
    ("query", "held_out"),
    [(quality_scores, QUALITY_HELD_OUT), (toxicity_scores, TOXICITY_HELD_OUT)],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, examples, tmp_path, query, held_out
):
    documents(spark, [(n, e[0]) for n, e in enumerate(examples)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels = create_small_df(
        spark, [(n, *e[1:]) for n, e in enumerate(examples)], LABELS
    )
    labels.where(held_out).write.parquet(str(tmp_path / "labels.parquet"))
    assert query(spark, str(tmp_path)).agg(count_distinct("score")).first()[0] == 1
