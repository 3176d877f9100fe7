"""Boosted-tree classifier for candidate PII spans, with per-kind thresholds calibrated on held-out text."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from landfall.llm.boosting import BoostedTrees, fit_trees, sigmoid
from landfall.llm.corpus import sanitize_text
from landfall.llm.pii.candidates import N_FEATURES, Candidate, generate_candidates
from landfall.llm.pii.examples import generate_synthetic_examples
from landfall.llm.pii.patterns import KINDS, Span, find_base_spans, sort_spans

MIN_PRECISION = 0.95
MAX_ANNOTATED = 20_000
NUM_SYNTHETIC_EXAMPLES = 6_000
CANDIDATES_PER_BATCH = 10_000

Example = tuple[str, Sequence[Span]]


def _feature_matrix(candidates: Sequence[Candidate]) -> np.ndarray:
    return np.array(
        [candidate.features for candidate in candidates], np.float64
    ).reshape(-1, N_FEATURES)


@dataclass(frozen=True)
class SpanModel:
    trees: BoostedTrees
    thresholds: dict[str, float]

    def find(self, text: str) -> dict[Span, float | None]:
        """Return the PII spans in a text, in order, each mapped to its probability (None for base spans).

        Base spans are always included. Accepted candidates are added in descending order of probability, then length,
        skipping any that overlap a previously added candidate or are fully covered by base spans.
        """
        detections: dict[Span, float | None] = dict.fromkeys(find_base_spans(text))
        base_mask, added_mask = np.zeros((2, len(text)), bool)
        for span in detections:
            base_mask[span.start : span.end] = True
        for probability, _, span in sorted(
            self._accepted(generate_candidates(text)), reverse=True
        ):
            span_slice = slice(span.start, span.end)
            if not (added_mask[span_slice].any() or base_mask[span_slice].all()):
                detections[span], added_mask[span_slice] = probability, True
        return {span: detections[span] for span in sort_spans(detections)}

    def _accepted(
        self, candidates: Sequence[Candidate]
    ) -> Iterable[tuple[float, int, Span]]:
        for offset in range(0, len(candidates), CANDIDATES_PER_BATCH):
            batch = candidates[offset : offset + CANDIDATES_PER_BATCH]
            for (span, _), probability in zip(
                batch, sigmoid(self.trees.log_odds(_feature_matrix(batch))).tolist()
            ):
                if probability >= self.thresholds[span.kind]:
                    yield probability, span.end - span.start, span


def _label_candidates(
    examples: Sequence[Example],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features, kinds and labels of all candidates. Only exact matches of annotated spans are positive."""
    labelled = [
        (candidate, candidate.span in spans)
        for text, spans in examples
        for candidate in generate_candidates(text)
    ]
    kinds = np.array([candidate.span.kind for candidate, _ in labelled], str)
    return (
        _feature_matrix([candidate for candidate, _ in labelled]),
        kinds,
        np.array([label for _, label in labelled], bool),
    )


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that reaches `min_precision`, or infinity if none does."""
    for threshold in np.linspace(0.5, 0.995, 100).tolist():
        accepted_labels = labels[probabilities >= threshold]
        if len(accepted_labels) and accepted_labels.mean() >= min_precision:
            return threshold
    return np.inf


def fit_span_model(
    examples: Iterable[Example], min_precision: float = MIN_PRECISION
) -> SpanModel:
    """Fit the trees on two thirds of the examples, and the calibration and thresholds on the rest.

    A kind that has no held-out examples, or never reaches `min_precision` on them, is detected by base patterns only.
    """
    examples = list(examples)
    features, _, labels = _label_candidates(examples[0::3] + examples[1::3])
    trees = fit_trees(features, labels, trees=60, depth=5)
    features, kinds, labels = _label_candidates(examples[2::3])
    trees = trees.calibrated(features, labels)
    probabilities = sigmoid(trees.log_odds(features))
    thresholds = {
        kind: _select_threshold(
            probabilities[kinds == kind], labels[kinds == kind], min_precision
        )
        for kind in KINDS
    }
    return SpanModel(trees, thresholds)


def sample_annotated_examples(
    annotated: DataFrame, max_rows: int = MAX_ANNOTATED
) -> list[Example]:
    """Sample up to `max_rows` examples by hash from rows with `text` and `spans` (`kind`, `start`, `end`)."""
    sample = (
        annotated.select(sanitize_text().alias("text"), "spans")
        .orderBy(xxhash64("text", "spans"))
        .limit(max_rows)
    )
    return [
        (text, [Span(s.kind, s.start, s.end) for s in spans or () if s])
        for text, spans in sample.collect()
    ]


def default_span_model() -> SpanModel:
    """Fit a deterministic model on synthetic sentences."""
    return fit_span_model(generate_synthetic_examples(NUM_SYNTHETIC_EXAMPLES))
