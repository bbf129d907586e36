"""Detect credentials in text with regex rules, then a character-level CNN for candidates the rules don't cover."""

from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from pannier.llm.arrays import lengths_to_offsets
from pannier.llm.char_cnn import (
    AFTER,
    BEFORE,
    CORE,
    CharCnn,
    build_frames,
    frames_to_matrix,
)
from pannier.llm.secret_rules import (
    CANDIDATE_PATTERN,
    find_candidate_spans,
    extract_context,
    find_credential_values,
    find_rule_matches,
)
from pannier.llm.training import Calibration
from pannier.llm.words import split_into_blocks

SECRETS_TYPE = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, probability: DOUBLE, match_start: BIGINT>>"
_SECRET_ARROW_TYPE = pa.struct(
    dict(
        kind=pa.string(),
        start=pa.int64(),
        end=pa.int64(),
        probability=pa.float64(),
        match_start=pa.int64(),
    )
)

# One in this many findings is held out of training to calibrate the network and choose the threshold.
HOLDOUT_MODULUS = 4


@dataclass(frozen=True)
class SecretModel:
    """A trained network, its calibration, and the probability threshold for classifying a candidate as a secret.

    User-chosen passwords resemble benign identifiers, so a separate ``passwords`` model also scores the values that
    follow a credential keyword.
    """

    network: CharCnn
    calibration: Calibration
    threshold: float
    passwords: "SecretModel | None" = None

    def probabilities(self, findings: list[tuple[str, str, str]]) -> np.ndarray:
        """Return the probability that each candidate, given as ``(before, candidate, after)``, is or contains a secret."""
        finding_frames = [build_frames(*finding) for finding in findings]
        logits = self.network.logits(
            frames_to_matrix(frame for frames in finding_frames for frame in frames)
        )
        return self.calibration(
            np.maximum.reduceat(
                logits,
                lengths_to_offsets(np.fromiter(map(len, finding_frames), int))[:-1],
            )
        )


def train_secret_model(
    findings: DataFrame, recall: float = 0.99, max_findings: int = 4_000, seed: int = 0
) -> SecretModel:
    """Train on at most ``max_findings`` distinct ``findings``: ``before``, ``candidate``, ``after`` and ``is_secret``.

    A quarter of the candidates are held out for calibration. The threshold is the highest probability that achieves
    the target ``recall`` on new secrets from the same distribution, as closely as the holdout size allows. Null
    contexts are treated as empty, and findings with a null candidate or label are ignored. Raises ``ValueError`` if
    the holdout set doesn't contain both classes.

    The password model is trained the same way, with the same limit, on findings flagged by the optional
    ``is_password`` column. It is omitted if its holdout set doesn't contain both classes.
    """
    if not 0 < recall <= 1:
        raise ValueError("The recall must be above 0 and at most 1.")
    examples = findings.dropna(subset=["candidate", "is_secret"]).selectExpr(
        f"right(ifnull(before, ''), {BEFORE}) AS before",
        f"left(candidate, {CORE}) AS candidate",
        f"left(ifnull(after, ''), {AFTER}) AS after",
        "is_secret",
        (
            "ifnull(is_password, false) AS is_password"
            if "is_password" in findings.columns
            else "false AS is_password"
        ),
    )
    model, password_model = (
        _fit_model(
            examples.where(predicate).drop("is_password"), recall, max_findings, seed
        )
        for predicate in ("NOT is_password", "is_password")
    )
    if not model:
        raise ValueError(
            "There are too few findings: both secrets and harmless candidates are needed."
        )
    return replace(model, passwords=password_model)


def _fit_model(
    examples: DataFrame, recall: float, max_findings: int, seed: int
) -> SecretModel | None:
    sample = (
        examples.distinct().orderBy(xxhash64(*examples.columns)).limit(max_findings)
    )
    sample = sample.selectExpr(
        "*", f"pmod(xxhash64(candidate), {HOLDOUT_MODULUS}) = 0 AS held_back"
    ).collect()
    inputs = frames_to_matrix(
        build_frames(row.before, row.candidate, row.after)[0] for row in sample
    )
    labels, is_holdout = (
        np.array([row[name] for row in sample], bool)
        for name in ("is_secret", "held_back")
    )
    if len(set(labels[is_holdout])) < 2:
        return None

    network = CharCnn.trained(inputs[~is_holdout], labels[~is_holdout], seed)
    logits = network.logits(inputs[is_holdout])
    calibration = Calibration.isotonic(logits, labels[is_holdout], 1.0)
    # A new secret scores below the k-th lowest of n held-out secrets with probability k / (n + 1).
    secret_scores = np.sort(calibration(logits[labels[is_holdout]]))
    return SecretModel(
        network,
        calibration,
        float(secret_scores[max(int((len(secret_scores) + 1) * (1 - recall)) - 1, 0)]),
    )


def scan_secrets(
    docs: DataFrame, model: SecretModel, output_col: str = "secrets"
) -> DataFrame:
    """Scan each row's full text and store the detected secrets in ``output_col``, without a shuffle.

    Each secret has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and the network's ``probability``.
    Secrets are sorted by start and then by kind in ``RULES`` order. Rule matches are always kept; other candidates are
    added with kind ``model`` if they reach the threshold. Null or empty text gives an empty list, and identical texts
    give identical results. All other columns pass through unchanged, including nulls.

    ``match_start`` is the start of the keyword for an assignment, and equals ``start`` for all other secrets.
    """

    def scan(texts: pa.Array) -> pa.Array:
        results = (
            _detect_secrets(texts[block].fill_null("").to_pylist(), model)
            for block in split_into_blocks(texts)
        )
        return pa.array(chain.from_iterable(results), pa.list_(_SECRET_ARROW_TYPE))

    return docs.withColumn(output_col, arrow_udf(scan, SECRETS_TYPE)("text"))


def _detect_secrets(texts: list[str], model: SecretModel) -> list[list[tuple]]:
    candidates = [
        (text_idx, span)
        for text_idx, text in enumerate(texts)
        for span in find_candidate_spans(text)
    ]
    findings = [extract_context(texts[text_idx], span) for text_idx, span in candidates]
    probabilities = model.probabilities(findings)
    accepted = (probabilities >= model.threshold) | np.array(
        [span.kind != "model" for _, span in candidates], bool
    )
    if model.passwords:
        credential_spans = {
            text_idx: find_credential_values(texts[text_idx])
            for text_idx in {text_idx for text_idx, _ in candidates}
        }
        indices = np.flatnonzero(
            [span[1:] in credential_spans[text_idx] for text_idx, span in candidates]
        )
        password_probs = model.passwords.probabilities([findings[i] for i in indices])
        # Ignore the main network's score for formats outside its training distribution.
        in_distribution = [
            candidates[i][1].kind != "model"
            or bool(CANDIDATE_PATTERN.fullmatch(findings[i][1]))
            for i in indices
        ]
        accepted[indices] = (accepted[indices] & np.array(in_distribution, bool)) | (
            password_probs >= model.passwords.threshold
        )
        probabilities[indices] = np.maximum(
            probabilities[indices] * in_distribution, password_probs
        )
    rule_text_indices = {
        text_idx for text_idx, span in candidates if span.kind != "model"
    }
    match_starts = {
        (text_idx, span): start
        for text_idx in rule_text_indices
        for span, start in find_rule_matches(texts[text_idx]).items()
    }
    secrets = [[] for _ in texts]
    for (text_idx, span), probability, is_secret in zip(
        candidates, probabilities.tolist(), accepted, strict=True
    ):
        if is_secret:
            secrets[text_idx].append(
                (*span, probability, match_starts.get((text_idx, span), span.start))
            )
    return secrets
