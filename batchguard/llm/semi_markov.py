"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A token sequence is split into labelled segments. Label 0 marks a single token outside any entity.
Each entity is scored from its segment-level features and the previous label. Dynamic programming
over the candidate segments infers all boundaries and labels jointly.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from operator import attrgetter
from typing import NamedTuple

import numpy as np

OUTSIDE = 0
LEARNING_RATE = 0.5


class Segment(NamedTuple):
    """A candidate entity spanning tokens ``[start, end)``, with its feature names."""

    start: int
    end: int
    features: tuple[str, ...]


class Edge(NamedTuple):
    """A lattice edge spanning tokens ``[start, end)``, with a score for each label."""

    start: int
    end: int
    scores: np.ndarray


class Example(NamedTuple):
    """A training example: candidate segments sorted by end, and gold labels keyed by span."""

    segments: Sequence[Segment]
    entities: dict[tuple[int, int], int]


@dataclass(frozen=True)
class SegmentModel:
    """CRF parameters: a feature-to-row index, per-label feature weights and transition weights."""

    rows: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def score(self, segment: Segment) -> Edge:
        """Score a segment for each label, masking out ``OUTSIDE``."""
        feature_ids = [
            self.rows[name] for name in segment.features if name in self.rows
        ]
        scores = self.weights[feature_ids].sum(axis=0)
        scores[OUTSIDE] = -np.inf
        return Edge(segment.start, segment.end, scores)

    def best_entities(self, segments: Iterable[Segment]) -> list[tuple[int, int, int]]:
        """Return ``(start, end, label)`` for each entity in the highest-scoring segmentation."""
        gains = self.transitions - self.transitions[:, [OUTSIDE]]
        margin = gains.max(axis=0) + (self.transitions - self.transitions[OUTSIDE]).max(
            axis=1
        )

        def is_viable(edge: Edge) -> bool:
            """Check if the edge's upper bound reaches the score of labelling it all ``OUTSIDE``."""
            outside_score = (edge.end - edge.start - 1) * self.transitions[
                OUTSIDE, OUTSIDE
            ]
            return (edge.scores + margin).max() >= outside_score

        # A token with no viable edge must be OUTSIDE, so each side of it decodes independently.
        entities, group, group_end = [], [], 0
        for edge in sorted(
            filter(is_viable, map(self.score, segments)), key=attrgetter("start")
        ):
            if group and edge.start > group_end:
                entities += self._decode(group)
                group = []
            group.append(edge)
            group_end = max(group_end, edge.end)
        return entities + self._decode(group) if group else entities

    def gradient(self, example: Example) -> tuple[np.ndarray, np.ndarray]:
        """Return observed minus expected counts for segment labels and label transitions."""
        edges = self._with_single_tokens(list(map(self.score, example.segments)))
        first = min(edge.start for edge in edges)
        last = edges[-1].end
        alpha_end, alpha_start = self._forward(edges, np.logaddexp)
        log_z = alpha_start[last][OUTSIDE]
        beta_start = {last: self._outside()}
        beta_end = {}
        segment_grads = {}
        for start, end, scores in reversed(edges):
            if end not in beta_end:
                beta_end[end] = np.logaddexp.reduce(
                    self.transitions + beta_start[end], axis=1
                )
            suffix_scores = scores + beta_end[end]
            beta_start[start] = np.logaddexp(
                beta_start.get(start, -np.inf), suffix_scores
            )
            if scores[OUTSIDE] < 0:
                segment_grads[start, end] = -np.exp(
                    alpha_start[start] + suffix_scores - log_z
                )
        transition_grads = -sum(
            np.exp(alpha_end[pos][:, None] + self.transitions + beta_start[pos] - log_z)
            for pos in beta_start
        )
        pos, prev_label = first, OUTSIDE
        gold_by_start = {
            start: (end, label) for (start, end), label in example.entities.items()
        }
        while pos <= last:
            end, label = gold_by_start.get(pos, (pos + 1, OUTSIDE))
            transition_grads[prev_label, label] += 1
            if label != OUTSIDE:
                segment_grads[pos, end][label] += 1
            pos, prev_label = end, label
        return (
            np.array([segment_grads[s.start, s.end] for s in example.segments]),
            transition_grads,
        )

    def _decode(self, candidates: list[Edge]) -> list[tuple[int, int, int]]:
        edges = self._with_single_tokens(candidates)
        first, end = min(edge.start for edge in edges), edges[-1].end
        alpha_end, alpha_start = self._forward(edges, np.maximum)
        incoming = {}
        for edge in edges:
            incoming.setdefault(edge.end, []).append(edge)
        entities, label = [], OUTSIDE
        while end > first:
            label = int((alpha_end[end] + self.transitions[:, label]).argmax())
            paths = (
                (alpha_start[start][label] + s[label], start)
                for start, _, s in incoming[end]
            )
            _, start = max(paths)
            if label != OUTSIDE:
                entities.append((start, end, label))
            end = start
        return entities[::-1]

    def _outside(self) -> np.ndarray:
        return np.where(np.arange(len(self.transitions)) == OUTSIDE, 0.0, -np.inf)

    def _with_single_tokens(self, candidates: list[Edge]) -> list[Edge]:
        """Add an ``OUTSIDE`` edge for each token in the candidates' range and sort by end."""
        outside = self._outside()
        tokens = range(
            min(edge.start for edge in candidates), max(edge.end for edge in candidates)
        )
        outside_edges = [Edge(token, token + 1, outside) for token in tokens]
        return sorted(candidates + outside_edges, key=attrgetter("end"))

    def _forward(self, edges: list[Edge], combine: np.ufunc) -> tuple[dict, dict]:
        """Compute per-label forward scores for segments ending and starting at each boundary."""
        alpha_end = {min(edge.start for edge in edges): self._outside()}
        alpha_start = {}

        def get_alpha_start(pos: int) -> np.ndarray:
            if pos not in alpha_start:
                alpha_start[pos] = combine.reduce(
                    alpha_end[pos][:, None] + self.transitions
                )
            return alpha_start[pos]

        for start, end, scores in edges:
            alpha_end[end] = combine(
                alpha_end.get(end, -np.inf), get_alpha_start(start) + scores
            )
        get_alpha_start(edges[-1].end)
        return alpha_end, alpha_start


def fit_segment_model(
    examples: Sequence[Example], n_labels: int, epochs: int = 3, seed: int = 1
) -> SegmentModel:
    """Maximise the conditional likelihood of the examples with AdaGrad."""
    names = {
        name for example in examples for s in example.segments for name in s.features
    }
    vocab = {name: row for row, name in enumerate(sorted(names))}
    params = np.zeros((len(vocab) + n_labels, n_labels))
    model = SegmentModel(vocab, params[: len(vocab)], params[len(vocab) :])
    sum_sq_grads = np.full_like(params, 0.1)
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for example in (examples[i] for i in rng.permutation(len(examples))):
            segment_grads, transition_grads = model.gradient(example)
            feature_ids = [
                vocab[name] for segment in example.segments for name in segment.features
            ]
            rows, inverse = np.unique(
                [*feature_ids, *range(len(vocab), len(params))], False, True
            )
            feature_grads = np.repeat(
                segment_grads, [len(s.features) for s in example.segments], axis=0
            )
            grads = np.zeros((len(rows), n_labels))
            np.add.at(grads, inverse, np.vstack([feature_grads, transition_grads]))
            sum_sq_grads[rows] += grads**2
            params[rows] += LEARNING_RATE * grads / np.sqrt(sum_sq_grads[rows])
    return model
