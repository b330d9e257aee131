"""Walks the groups of a partition that is sorted by its key, across the borders of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Frames that hold only whole groups, each with the positions where groups start and end.

    Only the last, perhaps unfinished, group is carried to the next batch, so memory is bounded by
    a batch and the largest group.
    """
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        if rest and all(rest[-1][k].iat[-1] == batch[k].iat[0] == batch[k].iat[-1] for k in keys):
            rest.append(batch)
            continue
        frame = pd.concat([*rest, batch], ignore_index=True) if rest else batch.reset_index(drop=True)
        ends = _borders(frame, keys)
        last = ends[-2]
        if last:
            yield frame.iloc[:last], ends[:-1]
        rest = [frame.iloc[last:]]
    if rest:
        frame = pd.concat(rest, ignore_index=True)
        yield frame, _borders(frame, keys)


def _borders(frame: pd.DataFrame, keys: list[str]) -> np.ndarray:
    new = np.zeros(len(frame), bool)
    new[0] = True
    for k in keys:
        values = frame[k].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(new), len(frame))
