"""Locality-sensitive hashing for the edit distance between windows of words.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a window. Each step emits the
current word and advances only if a random bit, determined by the step and the word, is set. An edit misaligns two
walks, but they tend to realign and then emit the same words, so a small edit distance gives a small Hamming distance.
A signature samples a few coordinates of one embedding, and each repetition uses an independent walk and sample.
"""

from typing import NamedTuple

import numpy as np

SAMPLED_COORDINATES = 3
PADDING = 0

_CALIBRATION_TRIALS = 400
_REPETITIONS_PER_ATTEMPT = 64


class RandomWalks(NamedTuple):
    """Random walk parameters, indexed by step and repetition.

    ``coins`` holds the multipliers that hash a word to its advance bit. ``weights`` holds each coordinate's weight
    in the signature, which is 0 for all but the sampled coordinates.
    """

    coins: np.ndarray
    weights: np.ndarray

    @property
    def repetitions(self) -> int:
        """Number of signatures per window."""
        return self.coins.shape[1]


def signatures(windows: np.ndarray, walks: RandomWalks) -> np.ndarray:
    """Compute LSH signatures of shape (repetitions, windows) from word hashes with one window per row."""
    n_windows, window_size = windows.shape
    padded_width = len(walks.coins) + 1
    padded = np.full((n_windows, padded_width), PADDING, np.uint32)
    padded[:, :window_size] = windows
    words = padded.ravel()
    positions = np.tile(np.arange(n_windows) * padded_width, (walks.repetitions, 1))
    result = np.zeros(positions.shape, np.uint64)
    for multipliers, weights in zip(walks.coins, walks.weights):
        current = words.take(positions)
        sampled_reps = np.flatnonzero(weights)
        result[sampled_reps] += (current[sampled_reps] + np.uint64(1)) * weights[
            sampled_reps, None
        ]
        current *= multipliers[:, None]
        current >>= 31
        positions += current
    return result


def calibrate_walks(window_size: int, n_edits: int, recall: float) -> RandomWalks:
    """Generate enough repetitions to reach the target ``recall`` on windows with ``n_edits`` random edits.

    The embedding's theoretical bounds are far too loose for choosing the repetition count, so it is calibrated
    empirically on random windows. The result is deterministic for the same arguments.
    """
    rng = np.random.default_rng([window_size, n_edits])
    originals = rng.integers(1, 2**32, (_CALIBRATION_TRIALS, window_size), np.uint32)
    edited = np.array(
        [_apply_random_edits(window, n_edits, rng) for window in originals], np.uint32
    )
    max_misses = int((1 - recall) * _CALIBRATION_TRIALS)
    walk_batches = []
    while len(originals) > max_misses:
        walks = _generate_random_walks(window_size, _REPETITIONS_PER_ATTEMPT, rng)
        has_collided = np.logical_or.accumulate(
            signatures(originals, walks) == signatures(edited, walks)
        )
        required_reps = np.count_nonzero((~has_collided).sum(axis=1) > max_misses) + 1
        walk_batches.append([field[:, :required_reps] for field in walks])
        originals, edited = originals[~has_collided[-1]], edited[~has_collided[-1]]
    return RandomWalks(*map(np.hstack, zip(*walk_batches)))


def _generate_random_walks(
    window_size: int, repetitions: int, rng: np.random.Generator
) -> RandomWalks:
    """Generate walks of ``2 * window_size`` steps, the expected number needed to traverse a window.

    The sampled coordinates are stratified across those steps.
    """
    shape = (2 * window_size, repetitions)
    weights = np.zeros(shape, np.uint64)
    for stratum in range(SAMPLED_COORDINATES):
        steps = (
            (stratum + rng.random(repetitions)) * shape[0] / SAMPLED_COORDINATES
        ).astype(int)
        weights[steps, np.arange(repetitions)] = (
            rng.integers(0, 2**64, repetitions, np.uint64) | 1
        )
    return RandomWalks(rng.integers(0, 2**32, shape, np.uint32) | 1, weights)


def _apply_random_edits(
    window: np.ndarray, n_edits: int, rng: np.random.Generator
) -> list[int]:
    """Apply random substitutions, insertions and deletions, then truncate or pad to the original length."""
    words = window.tolist()
    random_words = rng.integers(1, 2**32, 2 * n_edits).tolist()
    for position in sorted(
        rng.choice(len(words), n_edits, replace=False), reverse=True
    ):
        new_word = random_words.pop()
        words[position : position + 1] = ([new_word], [new_word, words[position]], [])[
            rng.integers(3)
        ]
    return (words + random_words)[: len(window)]
