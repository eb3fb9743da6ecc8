"""A character-level bidirectional LSTM with CRF transitions, in NumPy.

Arrays are time-major with the batch axis last, so each step is a few large vectorized operations.
Both directions run in the same step. Tag 0 means outside any span.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from hamsift.llm.arrays import lengths_to_offsets, expand_ranges

# ASCII characters keep their codes. Non-ASCII characters share one code, and another pads windows.
OTHER_CHARACTER = 128
PADDING = 129
EMBEDDING_SIZE = 8
HIDDEN_SIZE = 8

# A window scores the characters of its core, and reads a margin on either side as context.
WINDOW_CORE = 384
WINDOW_MARGIN = 32
WINDOW_BATCH_SIZE = 1024

LEARNING_RATE = 0.03

_ROUNDING_TOLERANCE = 0.1


class Tagger(NamedTuple):
    """Model weights. Gates are in the order input, forget, output, candidate."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    transitions: np.ndarray


class _LstmStep(NamedTuple):
    inputs: np.ndarray
    gates: np.ndarray
    previous_cell: np.ndarray
    squashed_cell: np.ndarray
    hidden: np.ndarray


def encode_characters(code_points: np.ndarray) -> np.ndarray:
    return np.minimum(code_points, OTHER_CHARACTER).astype(np.uint8)


def tag_texts(tagger: Tagger, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Predict a tag for every character in texts of any length.

    Each text is split into overlapping windows, and a character takes its emission scores from
    the window whose core contains it. The result is the Viterbi path over the whole text. Most
    characters provably have tag 0 on that path, which leaves short candidate spans that can be
    decoded as a batch.
    """
    lengths = np.diff(offsets)
    # The last core of a text always ends in padding, so no span crosses into the next text.
    n_windows = lengths // WINDOW_CORE + 1
    padded_offsets = lengths_to_offsets(n_windows * WINDOW_CORE + 2 * WINDOW_MARGIN)
    padded_codes = np.full(padded_offsets[-1], PADDING, np.uint8)
    padded_codes[expand_ranges(padded_offsets[:-1] + WINDOW_MARGIN, lengths)] = codes
    core_offsets = expand_ranges(np.zeros_like(n_windows), n_windows) * WINDOW_CORE
    starts = np.repeat(padded_offsets[:-1], n_windows) + core_offsets
    is_text = (
        np.arange(WINDOW_CORE) < (np.repeat(lengths, n_windows) - core_offsets)[:, None]
    )

    def score_windows(windows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        timesteps = np.arange(WINDOW_CORE + 2 * WINDOW_MARGIN)[:, None]
        for batch_start in range(0, len(windows), WINDOW_BATCH_SIZE):
            batch = windows[batch_start : batch_start + WINDOW_BATCH_SIZE]
            yield batch, compute_emissions(
                tagger, padded_codes[timesteps + starts[batch]]
            )[WINDOW_MARGIN:-WINDOW_MARGIN]

    # Store only one score margin per character; the few windows with candidates are rescored.
    score_margins = np.empty(is_text.shape, np.float32)
    tags = np.zeros(is_text.shape, np.uint8)
    for batch, scores in score_windows(np.arange(len(starts))):
        score_margins[batch] = (scores[:, 1:].max(axis=1) - scores[:, 0]).T
    is_candidate = (
        candidate_span_mask(score_margins.ravel(), tagger.transitions).reshape(
            score_margins.shape
        )
        & is_text
    )
    if is_candidate.any():
        rescored = score_windows(np.flatnonzero(is_candidate.any(axis=1)))
        span_scores = np.vstack(
            [
                scores.transpose(2, 0, 1)[is_candidate[batch]]
                for batch, scores in rescored
            ]
        )
        boundaries = np.flatnonzero(np.diff(is_candidate.ravel(), prepend=False))
        tags[is_candidate] = viterbi(
            span_scores,
            lengths_to_offsets(boundaries[1::2] - boundaries[::2]),
            tagger.transitions,
        )
    return tags[is_text]


def compute_emissions(
    tagger: Tagger, codes: np.ndarray, trace: list[_LstmStep] | None = None
) -> np.ndarray:
    """Return emission scores of shape (time, tag, window); ``trace`` collects the LSTM steps."""
    scores = np.tile(tagger.output_bias, (len(codes), 1, codes.shape[1]))
    for t, step in enumerate(_run_lstm_steps(tagger, codes)):
        forward, backward = tagger.output @ step.hidden
        scores[t] += forward
        scores[~t] += backward
        if trace is not None:
            trace.append(step)
    return scores


def viterbi(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the best tag sequence for each span of ``scores``, assuming tag 0 on both sides."""
    longest_first = np.argsort(-np.diff(offsets))
    starts = offsets[longest_first]
    ends = offsets[longest_first + 1]
    active_counts = np.searchsorted(starts - ends, -np.arange(ends[0] - starts[0]))

    path_scores = scores.astype(np.float64)
    path_scores[starts] += transitions[0]
    for t, n_spans in enumerate(active_counts[1:]):
        rows = starts[:n_spans] + t
        path_scores[rows + 1] += (path_scores[rows, :, None] + transitions).max(axis=1)
    tags = np.empty(len(path_scores), np.uint8)
    next_tags = np.zeros(len(starts), np.int64)
    for t, n_spans in enumerate(active_counts, start=1):
        rows = ends[:n_spans] - t
        transition_scores = transitions.T[next_tags[:n_spans]]
        tags[rows] = next_tags = (path_scores[rows] + transition_scores).argmax(axis=1)
    return tags


def candidate_span_mask(
    score_margins: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return a mask of the positions where the Viterbi path could have a nonzero tag.

    ``score_margins`` bounds how much any nonzero tag outscores tag 0. A run of nonzero tags is on
    the best path only if it beats an all-zero run. The maximum gain of a run through a position
    comes from its best start and its best end.
    """
    gains = transitions - transitions[0, 0]
    entry_gain = gains[0, 1:].max()
    stay_gain = gains[1:, 1:].max()
    exit_gain = gains[1:, 0].max()
    prefix_sums = np.append(0, np.cumsum(score_margins + stay_gain, dtype=np.float64))
    best_end = np.maximum.accumulate(prefix_sums[:0:-1])[::-1]
    return (
        best_end - np.minimum.accumulate(prefix_sums[:-1])
        >= stay_gain - entry_gain - exit_gain - _ROUNDING_TOLERANCE
    )


def train_tagger(
    sample_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    n_tags: int,
    n_steps: int,
    seed: int,
) -> Tagger:
    """Train a tagger with Adam on batches of character codes and their tags."""
    tagger = initialize_tagger(n_tags, seed)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in tagger] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        _, gradients = loss_and_gradients(tagger, *sample_batch())
        norm = max(
            1.0, np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
        )
        learning_rate = LEARNING_RATE * min(1.0, 2.5 * (1 - (step - 1) / n_steps))
        for weights, gradient, m, v in zip(
            tagger, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient / norm - m)
            v += 0.01 * (np.square(gradient / norm) - v)
            weights -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            )
    return tagger


def initialize_tagger(n_tags: int, seed: int) -> Tagger:
    rng = np.random.default_rng(seed)
    gates = rng.normal(0, 0.15, (2, 4 * HIDDEN_SIZE, EMBEDDING_SIZE + HIDDEN_SIZE + 1))
    # Use a positive forget gate bias so early training sees more than the last few characters.
    gates[:, HIDDEN_SIZE : 2 * HIDDEN_SIZE, -1] = 0.8
    weights = (
        rng.normal(0, 0.3, (EMBEDDING_SIZE, PADDING + 1)),
        gates,
        rng.normal(0, 0.3, (2, n_tags, HIDDEN_SIZE)),
        np.zeros((n_tags, 1)),
        2 * np.eye(n_tags) - 2,
    )
    return Tagger(*(array.astype(np.float32) for array in weights))


def loss_and_gradients(
    tagger: Tagger, codes: np.ndarray, tags: np.ndarray
) -> tuple[float, Tagger]:
    """Compute the negative log-likelihood and its gradients by backpropagation through time."""
    trace = []
    scores = compute_emissions(tagger, codes, trace)
    loss, d_scores, d_transitions = _crf_loss(scores, tagger.transitions, tags)
    inputs, gates, previous_cell, tanh_cell, hidden = map(
        np.stack, zip(*trace, strict=True)
    )
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)

    d_direction_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
    d_lstm_output = tagger.output.swapaxes(1, 2) @ d_direction_scores
    d_hidden_d_cell = output_gate * (1 - np.square(tanh_cell))
    d_gates = np.concatenate([candidate, previous_cell, tanh_cell, input_gate], axis=2)
    d_gates[:, :, : 3 * HIDDEN_SIZE] *= (2 * gates * (1 - gates))[
        :, :, : 3 * HIDDEN_SIZE
    ]
    d_gates[:, :, 3 * HIDDEN_SIZE :] *= 1 - np.square(candidate)

    d_inputs = np.empty_like(inputs)
    d_hidden = 0
    d_cell = 0
    for t in reversed(range(len(codes))):
        d_hidden = d_hidden + d_lstm_output[t]
        d_cell = d_cell + d_hidden * d_hidden_d_cell[t]
        d_gates[t] *= np.concatenate([d_cell, d_cell, d_hidden, d_cell], axis=1)
        np.matmul(tagger.gates.swapaxes(1, 2), d_gates[t], out=d_inputs[t])
        d_hidden = d_inputs[t, :, EMBEDDING_SIZE:-1]
        d_cell = d_cell * forget_gate[t]

    d_embedded = d_inputs[:, 0, :EMBEDDING_SIZE] + d_inputs[::-1, 1, :EMBEDDING_SIZE]
    d_features = d_embedded.swapaxes(0, 1).reshape(EMBEDDING_SIZE, -1)
    d_embedding = [
        np.bincount(codes.ravel(), d_feature, PADDING + 1) for d_feature in d_features
    ]
    return loss, Tagger(
        np.array(d_embedding),
        (d_gates @ inputs.swapaxes(2, 3)).sum(axis=0),
        (d_direction_scores @ hidden.swapaxes(2, 3)).sum(axis=0),
        d_scores.sum(axis=(0, 2))[:, None],
        d_transitions,
    )


def _run_lstm_steps(tagger: Tagger, codes: np.ndarray) -> Iterator[_LstmStep]:
    hidden = cell = np.zeros((2, HIDDEN_SIZE, codes.shape[1]), tagger.gates.dtype)
    gate_starts = range(0, 4 * HIDDEN_SIZE, HIDDEN_SIZE)
    input_gate, forget_gate, output_gate, candidate = (
        np.s_[:, row : row + HIDDEN_SIZE] for row in gate_starts
    )
    for forward_codes, backward_codes in zip(codes, codes[::-1], strict=True):
        inputs = np.empty(
            (2, EMBEDDING_SIZE + HIDDEN_SIZE + 1, codes.shape[1]), cell.dtype
        )
        tagger.embedding.take(
            forward_codes, axis=1, out=inputs[0, :EMBEDDING_SIZE], mode="clip"
        )
        tagger.embedding.take(
            backward_codes, axis=1, out=inputs[1, :EMBEDDING_SIZE], mode="clip"
        )
        inputs[:, EMBEDDING_SIZE:-1] = hidden
        inputs[:, -1] = 1

        # A single tanh call activates all gates, since sigmoid(2z) = (1 + tanh(z)) / 2.
        gates = tagger.gates @ inputs
        np.tanh(gates, out=gates)
        sigmoid_gates = gates[:, : 3 * HIDDEN_SIZE]
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        previous_cell = cell
        cell = gates[forget_gate] * cell
        cell += gates[input_gate] * gates[candidate]
        tanh_cell = np.tanh(cell)
        hidden = gates[output_gate] * tanh_cell
        yield _LstmStep(inputs, gates, previous_cell, tanh_cell, hidden)


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its score and transition gradients with scaled forward-backward."""
    scores = scores - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions)
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scales = np.empty_like(exp_scores[:, :1])
    for t in range(len(exp_scores)):
        if t:
            forward[t] *= exp_transitions.T @ forward[t - 1]
        scales[t] = forward[t].sum(axis=0)
        forward[t] /= scales[t]
    exp_scores /= scales
    for t in range(len(exp_scores) - 1, 0, -1):
        backward[t - 1] = exp_transitions @ (exp_scores[t] * backward[t])

    one_hot = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        scores.dtype
    )
    observed_counts = (one_hot[:-1] @ one_hot[1:].swapaxes(1, 2)).sum(axis=0)
    expected_counts = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (one_hot * scores).sum()
        - (observed_counts * transitions).sum()
    )
    return float(loss), forward * backward - one_hot, expected_counts - observed_counts
