"""Suffix arrays and common prefixes of byte strings in numpy."""

from __future__ import annotations

import numpy as np


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one number, first byte highest; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(7, np.uint8)]).astype(np.uint64)
    out = np.zeros(len(data), np.uint64)
    for i in range(8):
        out = (out << np.uint64(8)) | padded[i:i + len(data)]
    return out


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of their suffixes, compared on ``depth`` bytes at least.

    Larsson and Sadakane's refinement: suffixes are grouped by a prefix, and
    each round sorts the groups that still have several members by the group of
    the suffix that begins where their common prefix ends, doubling it.
    """
    n = len(data)
    keys = eight_bytes(data)
    order = np.argsort(keys)
    heads = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])
    places = np.arange(n)
    rank = np.full(n + 1, -1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(heads, places, 0))
    prefix, slots = 8, places
    while prefix < depth:
        alone = heads & np.append(heads[1:], True)
        slots = slots[~alone]
        if not len(slots):
            break
        members = order[slots]
        group, following = rank[members], rank[np.minimum(members + prefix, n)]
        by = np.argsort(group * (n + 1) + following + 1)
        members, group, following = members[by], group[by], following[by]
        heads = np.concatenate([[True], (group[1:] != group[:-1]) | (following[1:] != following[:-1])])
        order[slots] = members
        rank[members] = np.maximum.accumulate(np.where(heads, slots, 0))
        prefix *= 2
    return order


def common_prefixes(data: np.ndarray, before: np.ndarray, begins: np.ndarray, counts: np.ndarray, limit: int) -> np.ndarray:
    """Length, up to ``limit``, of what every suffix shares with the one ``before`` it.

    Kasai's rule, run over many stretches of the data in step: the suffix one
    further on shares at least one byte less with its own neighbour, so bytes
    are not compared again.  Stretch ``i`` has ``counts[i]`` suffixes from
    ``begins[i]`` on; ``before`` is -1 where there is no neighbour.
    """
    keys = np.append(eight_bytes(data), np.uint64(0))
    shared = np.zeros(len(data), np.int64)
    order = np.argsort(-counts, kind="stable")
    begins, counts = begins[order], counts[order]
    length = np.zeros(len(begins), np.int64)
    last = np.full(len(begins), -1, np.int64)
    for t in range(int(counts.max(initial=0))):
        n = int(np.searchsorted(-counts, -t, side="left"))
        at = begins[:n] + t
        near = before[at]
        # The rule needs the last neighbour's own successor to be among the suffixes.
        follows = (last[:n] >= 0) & (before[np.minimum(last[:n] + 1, len(data) - 1)] > -2)
        length = np.where(follows, np.maximum(length[:n] - 1, 0), 0)
        live = np.flatnonzero((near >= 0) & (length < limit))
        while len(live):
            differ = keys[np.minimum(at[live] + length[live], len(data))] ^ keys[np.minimum(near[live] + length[live], len(data))]
            equal = differ == 0
            length[live[equal]] += 8
            rest, differ = live[~equal], differ[~equal]
            for byte in range(7):
                length[rest] += differ >> np.uint64(56 - 8 * byte) == 0
            live = live[equal]
            live = live[length[live] < limit]
        shared[at] = np.where(near >= 0, np.minimum(length, limit), 0)
        last = near
    return shared


def repeated_windows(segments: list[bytes], width: int) -> list[np.ndarray]:
    """For each segment, which of its ``width``-byte windows also start elsewhere in the segments."""
    data = np.frombuffer(b"".join(segments), np.uint8)
    sizes = np.array([len(s) for s in segments])
    begins, counts = np.cumsum(sizes) - sizes, np.maximum(sizes - width + 1, 0)
    starts = np.repeat(begins - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    whole = np.zeros(len(data), bool)
    whole[starts] = True
    order = suffix_array(data, len(data))
    order = order[whole[order]]
    before = np.full(len(data), -2, np.int64)
    before[order[:1]], before[order[1:]] = -1, order[:-1]
    shared = common_prefixes(data, before, begins, counts, width)
    twice = np.zeros(len(data), bool)
    again = shared[order] >= width
    twice[order[again]] = True
    twice[order[:-1][again[1:]]] = True
    return np.split(twice[starts], np.cumsum(counts)[:-1])
