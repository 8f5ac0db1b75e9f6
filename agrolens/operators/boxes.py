"""Counts and shares of the points in many boxes at once, without going through the points of each box.

Points are put in order by their bits, highest first, and a range of them is followed through each such step.
Time grows with points plus boxes and the squared logarithm of the points, not with points in boxes.
"""

from __future__ import annotations

import numpy as np


def _range_within(ordered: np.ndarray, centres: np.ndarray, width: float) -> tuple[np.ndarray, np.ndarray]:
    """First and end index of the ordered numbers that differ from each centre by at most ``width``."""
    def first(beyond):
        low, high = np.zeros(len(centres), np.int64), np.full(len(centres), len(ordered))
        while (searching := low < high).any():
            middle = (low + high) // 2
            found = beyond(ordered[np.minimum(middle, len(ordered) - 1)] - centres)
            low, high = np.where(searching & ~found, middle + 1, low), np.where(searching & found, middle, high)
        return low

    return first(lambda d: d >= -width), first(lambda d: d > width)


def _count_below(numbers: np.ndarray, begin: np.ndarray, end: np.ndarray, limit: np.ndarray, bits: int) -> np.ndarray:
    """How many of ``numbers[begin:end]`` are below ``limit``, for many ranges; all have at most ``bits`` bits."""
    count = np.zeros(len(begin), np.int64)
    for bit in reversed(range(bits)):
        zero = numbers >> bit & 1 == 0
        before = np.r_[0, np.cumsum(zero)]
        low, high = before[begin], before[end]
        up = limit >> bit & 1 == 1
        count += np.where(up, high - low, 0)
        begin, end = np.where(up, before[-1] + begin - low, low), np.where(up, before[-1] + end - high, high)
        numbers = np.r_[numbers[zero], numbers[~zero]]
    return count


def box_shares(x: np.ndarray, y: np.ndarray, values: np.ndarray, at_x: np.ndarray, at_y: np.ndarray, width: float, height: float,
               percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Per box the number of points in it, and the smallest of their values that ``percent`` % of them don't exceed.

    Boxes reach ``width`` and ``height`` to either side of (at_x, at_y), ends included.  An empty one has the value NaN.
    """
    if not len(values):
        return np.zeros(len(at_x), np.int64), np.full(len(at_x), np.nan)
    order = np.argsort(x, kind="stable")
    begin, end = _range_within(x[order], at_x, width)
    heights, levels = np.unique(y, return_inverse=True)
    lowest, highest = _range_within(heights, at_y, height)
    distinct, ranks = np.unique(values, return_inverse=True)
    levels, ranks, bits = levels[order], ranks[order], len(heights).bit_length()

    def within(levels, begin, end):
        return _count_below(levels, begin, end, highest, bits) - _count_below(levels, begin, end, lowest, bits)

    count = within(levels, begin, end)
    wanted, found = -(-count * percent // 100), np.zeros(len(count), np.int64)
    for bit in reversed(range((len(distinct) - 1).bit_length())):
        zero = ranks >> bit & 1 == 0
        before = np.r_[0, np.cumsum(zero)]
        low, high = before[begin], before[end]
        smaller = within(levels[zero], low, high)
        up = wanted > smaller
        wanted, found = wanted - np.where(up, smaller, 0), found | up.astype(np.int64) << bit
        begin, end = np.where(up, before[-1] + begin - low, low), np.where(up, before[-1] + end - high, high)
        levels, ranks = np.r_[levels[zero], levels[~zero]], np.r_[ranks[zero], ranks[~zero]]
    return count, np.where(count > 0, distinct[np.minimum(found, len(distinct) - 1)], np.nan)
