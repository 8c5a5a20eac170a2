"""Weighted minwise signatures by thrown darts.

Every element of a set throws darts into the region between 0 and its weight. When and where a
dart lands depends on the element alone, so two sets share all darts in the regions they share.
Each dart belongs to one coordinate of the signature, and the earliest dart of a coordinate is
kept: two sets agree on a coordinate as often as they are similar (weighted Jaccard). A set
throws only as many darts as are needed to fill its coordinates, however large it is.
"""

from __future__ import annotations

import numpy as np

from cinelytics.llm.words import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _darts(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, until: np.ndarray) -> tuple[np.ndarray, ...]:
    """Owner, time and hash of all darts that land before each owner's time `until`.

    Regions are cut into cells of one unit of weight and one of time, and darts arrive in a
    cell at random intervals that its hash gives.
    """
    whole = np.ceil(weight).astype(np.int64)
    if (whole > 1).any():
        unit = np.arange(whole.sum()) - np.repeat(np.cumsum(whole) - whole, whole)
        owner, element, weight = (np.repeat(x, whole) for x in (owner, element, weight))
        element = np.where(unit > 0, mix(element + unit.astype(np.uint64) * _STEP), element)
        weight = weight - unit
    limit = until[owner]
    spans = np.ceil(limit).astype(np.int64)
    if (spans > 1).any():
        cell = np.arange(spans.sum()) - np.repeat(np.cumsum(spans) - spans, spans)
        owner, element, weight, limit = (np.repeat(x, spans) for x in (owner, element, weight, limit))
        element = np.where(cell > 0, mix(element ^ mix(cell.astype(np.uint64) + _STEP)), element)
    else:
        cell = np.zeros(len(owner), dtype=np.int64)
    time, found = cell.astype(np.float64), []
    end = np.minimum(limit, cell + 1)
    state = element
    while len(owner):
        state = mix(state + _STEP)
        time = time - np.log1p(-((state >> np.uint64(11)).astype(np.float64) * 2.0**-53))
        on = time < end
        owner, state, time, end, weight = owner[on], state[on], time[on], end[on], weight[on]
        inside = weight >= 1  # a partly filled unit of weight catches a dart by its height
        if not inside.all():
            inside |= (mix(state ^ _STEP) >> np.uint64(11)).astype(np.float64) * 2.0**-53 < weight
        found.append((owner[inside], time[inside], state[inside]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (owner, time, state)


def signatures(elements: np.ndarray, bounds: np.ndarray, size: int, weights: np.ndarray | None = None) -> np.ndarray:
    """A row of `size` dart hashes for each set `elements[bounds[i]:bounds[i + 1]]`; an empty set has zeros.

    Elements are 64-bit hashes with positive `weights` (1 by default). An element that occurs
    several times counts once, with its largest weight.
    """
    sets = len(bounds) - 1
    out = np.zeros((sets, size), dtype=np.uint64)
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(sets), counts)
    weights = np.ones(len(elements)) if weights is None else weights
    total = np.bincount(owner, weights, minlength=sets)
    needed = size * np.log(size) + 2 * size
    until = np.where(total > 0, needed / np.maximum(total, 1e-300), 0)
    open_ = total > 0
    while open_.any():
        some = open_[owner]
        who, time, dart = _darts(owner[some], elements[some], weights[some], until)
        slot = who * size + (mix(dart) % np.uint64(size)).astype(np.int64)
        order = np.lexsort((time, slot))
        slot, dart = slot[order], dart[order]
        first = np.flatnonzero(np.r_[True, slot[1:] != slot[:-1]]) if len(slot) else slot
        rows = np.zeros(sets * size, dtype=np.uint64)
        rows[slot[first]] = dart[first] | np.uint64(1)
        rows = rows.reshape(sets, size)
        full = open_ & (rows != 0).all(axis=1)
        out[full] = rows[full]
        open_ &= ~full  # a coordinate stayed empty: wait longer
        until = np.where(open_, until * 2, until)
    return out
