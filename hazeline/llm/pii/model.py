"""Train a PII span classifier with weak supervision, without manual labels.

Labeling functions vote on every candidate span in the corpus. Expectation-maximisation estimates
each function's reliability from their agreement (Dawid and Skene, 1979). The resulting soft labels
train a logistic classifier on the span's kind and evidence flags (Ratner et al., 2016).

Neither model distinguishes spans with the same kind and evidence, so both are fitted on counts
aggregated in Spark: at most ``len(PII_KINDS) * 2 ** len(EVIDENCE_FLAGS)`` rows for any corpus size.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.pii.candidates import (
    EVIDENCE_FLAGS,
    find_candidate_spans,
    has_evidence,
)
from hazeline.llm.pii.kinds import PII_KINDS

PRIOR_VOTES = 20
# Assume that every labeling function is better than chance and that none is perfect.
MIN_RELIABILITY, MAX_RELIABILITY = 0.6, 0.99
NO_VOTE_PROBABILITY = 0.1
L2_PENALTY = 0.01
CONVERGENCE_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelingFunction:
    """A rule that votes negative if flag ``against`` is set, else positive if ``in_favour`` is."""

    name: str
    in_favour: str | None
    against: str
    prior_reliability: float

    def votes(self, evidence_bits: np.ndarray) -> np.ndarray:
        """Return 1 (PII), -1 (not PII) or 0 (abstain) for each row of evidence bits."""
        positive_votes = (
            evidence_bits[:, EVIDENCE_FLAGS.index(self.in_favour)]
            if self.in_favour
            else 0
        )
        return np.where(
            evidence_bits[:, EVIDENCE_FLAGS.index(self.against)], -1, positive_votes
        )


LABELING_FUNCTIONS = (
    LabelingFunction("regex_format", "valid", "invalid", 0.9),
    LabelingFunction("regex_filler", None, "filler", 0.95),
    LabelingFunction("gazetteer", "known", "harmless", 0.85),
    LabelingFunction("context_words", "cue", "counter_cue", 0.85),
    LabelingFunction("context_glued", None, "glued", 0.8),
)


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic model with one bias per PII kind and one weight per evidence flag.

    ``reliabilities`` holds the estimated reliability of each labeling function.
    """

    biases: list[float]
    weights: Mapping[str, float]
    reliabilities: Mapping[str, float]

    def probability(self, span: Column) -> Column:
        """Return the probability that a candidate span is PII."""
        logit = F.lit(self.biases)[span["kind"]]
        for flag, weight in self.weights.items():
            logit += has_evidence(span, flag).cast("int") * weight
        return 1 / (1 + F.exp(-logit))


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit a classifier on all candidate spans in the ``text`` column.

    If there are no candidates, the resulting classifier rejects every span.
    """
    grouped_spans = docs.select(F.inline(find_candidate_spans(F.col("text")))).groupBy(
        "kind", "evidence"
    )
    kinds, evidence, counts = (
        np.array(sorted(grouped_spans.count().collect()), int).reshape(-1, 3).T
    )
    evidence_bits = evidence[:, None] >> np.arange(len(EVIDENCE_FLAGS)) & 1
    votes = np.column_stack([lf.votes(evidence_bits) for lf in LABELING_FUNCTIONS])

    priors = np.array([lf.prior_reliability for lf in LABELING_FUNCTIONS])
    reliabilities = estimate_reliabilities(votes, counts, priors)
    soft_labels = np.where(
        votes.any(axis=1), _posterior(votes, reliabilities), NO_VOTE_PROBABILITY
    )

    features = np.column_stack([np.eye(len(PII_KINDS))[kinds], evidence_bits])
    offset = _logit(NO_VOTE_PROBABILITY)
    biases, weights = np.split(
        _fit_logistic(features, soft_labels, counts, offset), [len(PII_KINDS)]
    )
    return SpanClassifier(
        (biases + offset).tolist(),
        dict(zip(EVIDENCE_FLAGS, weights.tolist(), strict=True)),
        {
            lf.name: float(r)
            for lf, r in zip(LABELING_FUNCTIONS, reliabilities, strict=True)
        },
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Estimate each labeling function's accuracy from vote patterns and their counts, using EM.

    Abstentions are ignored. The prior has the weight of ``PRIOR_VOTES`` votes, and a function whose
    votes never overlap with another's keeps its prior.
    """
    # Single-vote patterns carry no information about reliability and would only slow convergence.
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    reliabilities = priors
    while True:
        pii_probs = _posterior(votes, reliabilities)[:, None]
        expected_correct = counts @ (
            (votes > 0) * pii_probs + (votes < 0) * (1 - pii_probs)
        )
        updated = (expected_correct + PRIOR_VOTES * priors) / (
            counts @ np.abs(votes) + PRIOR_VOTES
        )
        updated = np.clip(updated, MIN_RELIABILITY, MAX_RELIABILITY)
        if np.abs(updated - reliabilities).max() < CONVERGENCE_TOLERANCE:
            return updated
        reliabilities = updated


def _posterior(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    return _sigmoid(votes @ _logit(reliabilities))


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, offset: float
) -> np.ndarray:
    """Minimise L2-regularised cross-entropy using Newton's method with backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights + offset
        cross_entropy = counts @ (np.logaddexp(0, logits) - targets * logits)
        return cross_entropy + L2_PENALTY / 2 * weights @ weights

    weights = np.zeros(features.shape[1])
    while True:
        probs = _sigmoid(features @ weights + offset)
        gradient = features.T @ (counts * (probs - targets)) + L2_PENALTY * weights
        hessian = features.T * (counts * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + L2_PENALTY * np.eye(len(weights)), gradient)
        while loss(weights - step) >= loss(weights):
            step /= 2
            if np.abs(step).max() < CONVERGENCE_TOLERANCE:
                return weights
        weights = weights - step


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _logit(probs):
    return np.log(probs / (1 - probs))
