"""Helpers for functions that see a partition as a stream of pandas batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd


def whole_groups(batches: Iterable[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Regroups batches sorted by ``key`` so that no value of it is spread over two of them."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch[key].to_numpy()
        cut = int(np.searchsorted(values, values[-1]))
        if cut:
            yield pd.concat([*held, batch[:cut]], ignore_index=True)
            held = []
        elif held and held[-1][key].iloc[-1] != values[0]:
            yield pd.concat(held, ignore_index=True)
            held = []
        held.append(batch[cut:])
    if held:
        yield pd.concat(held, ignore_index=True)
