"""SetSketch (Ertl, 2021): a compact, mergeable set sketch for locality-sensitive hashing and similarity estimation.

Every element draws an exponentially distributed value for each register. A register stores the minimum over the
set, quantized to a power of `BASE`. The probability that two sets match in a register is slightly higher than their
Jaccard similarity.
"""

import numpy as np

from tillhouse.llm.arrays import GOLDEN_GAMMA, mix64

NUM_REGISTERS = 256
REGISTER_TYPE = np.dtype("<u2")
# With this base and rate, 16 bits cover sets of 1 to 10**18 elements.
BASE, RATE = 1.001, 20.0

# Reject a similarity whose log-likelihood is more than this far below the maximum (about six standard deviations).
LOG_LIKELIHOOD_MARGIN = 18.0
_SIMILARITY_GRID = np.linspace(0, 1, 33)


def sketch(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute one row of registers per set from the sets' concatenated 64-bit `hashes`. Empty sets produce zeros.

    Each element seeds a Poisson process whose arrivals go to random registers, so its first arrival in any register
    is exponential. Arrival times increase, so an element is dropped once it can no longer lower any minimum.
    """
    minima = np.full((len(sizes), NUM_REGISTERS), np.inf)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    last_arrivals = np.zeros(len(hashes))
    num_drawn = 0
    while len(hashes):
        steps = min(max(2 * minima.size // len(hashes), 1), 2 * NUM_REGISTERS)
        bits = mix64(
            hashes
            + GOLDEN_GAMMA
            * np.arange(num_drawn + 1, num_drawn + steps + 1, dtype=np.uint64)[:, None]
        )
        arrivals = last_arrivals - np.cumsum(
            np.log(((bits >> 11).view(np.int64) + 0.5) * 2.0**-53), axis=0
        )
        register_indices = set_ids * NUM_REGISTERS + (bits & (NUM_REGISTERS - 1)).view(
            np.int64
        )
        np.minimum.at(
            minima.reshape(-1), register_indices.reshape(-1), arrivals.reshape(-1)
        )
        active = arrivals[-1] < minima.max(axis=1)[set_ids]
        hashes = hashes[active]
        set_ids = set_ids[active]
        last_arrivals = arrivals[-1][active]
        num_drawn = num_drawn + steps
    levels = np.floor(1 - np.log(minima / (NUM_REGISTERS * RATE)) / np.log(BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER_TYPE).max).astype(REGISTER_TYPE)


def merge_sketches(sketches: np.ndarray) -> np.ndarray:
    """Merge sketches, one per row, into the sketch of the union of their sets."""
    return sketches.max(axis=0)


def registers_per_band(threshold: float, max_false_negative_rate: float) -> int:
    """Return the largest LSH band width within the false negative limit at similarity `threshold`, or 1 if none is."""
    widths = range(1, NUM_REGISTERS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - threshold**width) ** (NUM_REGISTERS // width)
            <= max_false_negative_rate
        ),
        default=1,
    )


class JointEstimate:
    """Maximum likelihood estimate of one set's Jaccard similarity to each of several others. No set may be empty.

    The likelihood uses the number of equal, greater and smaller registers, along with the set sizes.
    """

    def __init__(
        self,
        registers: np.ndarray,
        size: int,
        other_registers: np.ndarray,
        other_sizes: np.ndarray,
    ):
        self._greater = np.count_nonzero(
            registers > other_registers, axis=1, keepdims=True
        )
        self._less = np.count_nonzero(
            registers < other_registers, axis=1, keepdims=True
        )
        self._share = (size / (size + other_sizes))[:, None]
        self._highest = (np.minimum(size, other_sizes) / np.maximum(size, other_sizes))[
            :, None
        ]
        log_likelihoods = self._log_likelihood(self._highest * _SIMILARITY_GRID)
        self._peak = log_likelihoods.max(axis=1)
        self.similarity = (
            self._highest[:, 0] * _SIMILARITY_GRID[log_likelihoods.argmax(axis=1)]
        )

    def may_reach(self, threshold: float) -> np.ndarray:
        """Return a mask of pairs whose sizes and registers are consistent with a similarity of at least `threshold`."""
        at_threshold = self._log_likelihood(np.minimum(self._highest, threshold))[:, 0]
        plausible = (self.similarity >= threshold) | (
            self._peak - at_threshold <= LOG_LIKELIHOOD_MARGIN
        )
        return plausible & (self._highest[:, 0] >= threshold)

    def _log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        p_greater = _greater_register_probability(
            self._share - (1 - self._share) * similarity
        )
        p_less = _greater_register_probability(
            1 - self._share - self._share * similarity
        )
        equal_count = NUM_REGISTERS - self._greater - self._less
        return (
            self._greater * np.log(p_greater)
            + self._less * np.log(p_less)
            + equal_count * np.log1p(-p_greater - p_less)
        )


def _greater_register_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set's register is greater, given the fraction of the union exclusive to that set."""
    return np.maximum(
        -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE), 1e-15
    )
