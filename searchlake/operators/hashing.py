"""Vectorised hashing of integers, for work inside tasks."""

import numpy as np


def splitmix64(values: np.ndarray, seed: int) -> np.ndarray:
    """A one-to-one, random-looking map of 64-bit integers: the SplitMix64 finaliser (Steele et al., 2014)."""
    mixed = values.astype(np.uint64) + np.uint64(
        (seed + 1) * 0x9E3779B97F4A7C15 % (1 << 64)
    )
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))
