"""SetSketch (Ertl, 2021): small registers that are mergeable like HyperLogLog and locality-sensitive like MinHash.

Each element draws an exponentially distributed value per register, and each register stores the logarithm of its
minimum, truncated to an integer. With a base close to 1, the fraction of equal registers in two sketches
approximates the Jaccard similarity of their sets.
"""

import numpy as np

from sensorlake.llm.arrays import offsets_to_segment_ids, mix64

BASE = 1.001
_RATE = 20.0
_MAX_REGISTER_VALUE = np.iinfo(np.uint16).max
# Target number of arrivals per step. With few elements, each draws several arrivals at once to reach it.
_ARRIVALS_PER_STEP = 1 << 13


def sketch_sets(
    elements: np.ndarray, offsets: np.ndarray, n_registers: int
) -> np.ndarray:
    """Return one row of 16-bit registers per set in a ragged array of 64-bit hashes. Empty sets get all zeros.

    An element's values are the first arrivals of a Poisson process that picks a register at each arrival.
    Arrival times increase, so an element can stop once its latest arrival exceeds all of its set's minima.
    """
    minima = np.full((len(offsets) - 1, n_registers), np.inf)
    set_ids = offsets_to_segment_ids(offsets)
    elapsed = np.zeros(len(elements))
    n_drawn = 0
    while len(elements):
        draw_ids = np.arange(
            n_drawn, n_drawn + min(_ARRIVALS_PER_STEP // len(elements) + 1, n_registers)
        )
        draws = mix64(elements + mix64(draw_ids)[:, None])
        times = -np.log(((draws >> 24).view(np.int64) + 0.5) / (1 << 40))
        times[0] += elapsed
        times = times.cumsum(axis=0) if len(draw_ids) > 1 else times
        register_ids = ((draws & 0xFFFFFF).view(np.int64) * n_registers) >> 24
        np.minimum.at(
            minima.ravel(),
            (set_ids * n_registers + register_ids).ravel(),
            times.ravel(),
        )
        active = np.flatnonzero(times[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        elapsed = times[-1, active]
        n_drawn = n_drawn + len(draw_ids)
    return np.clip(
        np.floor(1 - np.log(minima / (_RATE * n_registers)) / np.log(BASE)),
        0,
        _MAX_REGISTER_VALUE,
    ).astype(np.uint16)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge sketches pairwise, returning the sketch of each pair's union."""
    return np.maximum(left, right)


class JointEstimate:
    """Likelihood model for the Jaccard similarity of pairs of sets with known sizes ``left`` and ``right``.

    Of the ``n_registers`` registers, ``n_higher`` are higher and ``n_lower`` are lower in the left sketch.
    """

    def __init__(
        self,
        n_higher: np.ndarray,
        n_lower: np.ndarray,
        n_registers: int,
        left: np.ndarray,
        right: np.ndarray,
    ):
        self._counts = (
            n_higher.astype(float),
            n_lower.astype(float),
            (n_registers - n_higher - n_lower).astype(float),
        )
        self._shares = left / (left + right), right / (left + right)

    def most_likely(self) -> np.ndarray:
        """Return the maximum-likelihood similarity, using the closed form for a base close to 1."""
        (n_higher, n_lower, n_equal), (u, v) = self._counts, self._shares
        left = u**2 * (n_equal + n_lower)
        right = v**2 * (n_equal + n_higher)
        root = np.sqrt((left - right) ** 2 + 4 * n_higher * n_lower * (u * v) ** 2)
        return (left + right - root) / (2 * (n_higher + n_lower + n_equal) * u * v)

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of ``similarity`` given the register counts, up to a constant."""
        u, v = self._shares
        p_higher, p_lower = (
            -np.log1p(-np.maximum(excess, 0) * (BASE - 1) / BASE) / np.log(BASE)
            for excess in (u - v * similarity, v - u * similarity)
        )
        probabilities = p_higher, p_lower, 1 - p_higher - p_lower
        return sum(
            count * np.log(np.maximum(p, 1e-12))
            for count, p in zip(self._counts, probabilities)
        )

    def may_reach(self, threshold: float, miss_rate: float) -> np.ndarray:
        """Return a mask of the pairs for which a likelihood-ratio test cannot rule out reaching ``threshold``.

        The false negative rate at the threshold is about ``miss_rate``.
        """
        mle = self.most_likely()
        return (mle >= threshold) | (
            self.log_likelihood(threshold) - self.log_likelihood(mle)
            >= np.log(miss_rate)
        )
