"""64-bit hashes of the words of many texts at once."""

from __future__ import annotations

import numpy as np

FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts, ASCII capitals made small, with a line feed before each and after the
    last, and the position where each text starts."""
    codes = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le", "replace"), dtype=np.uint32)
    codes = codes + np.uint32(32) * ((codes >= 65) & (codes <= 90))
    return codes, np.cumsum(np.array([1] + [len(t) + 1 for t in texts]))[:-1]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Every bit of the result depends on every bit of the number."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, base)]))


def run_hashes(codes: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each run of positions where ``inside`` holds; the first and last position are outside.

    A hash is a polynomial of the run's code points, taken from running sums.
    """
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = np.cumsum(codes * _powers(FACTOR, len(codes) - 1))
    return starts, ends, mixed((sums[ends - 1] - sums[starts - 1]) * _powers(INVERSE, len(codes) - 1)[starts])
