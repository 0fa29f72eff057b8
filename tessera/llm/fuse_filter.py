"""Static binary fuse filters over 64-bit keys.

A filter holds an 8-bit fingerprint table in which three cells, close to each
other, combine to a key's fingerprint.  It needs about 9 bits a key, never
misses a key that it was built from, and lets 1 in 256 others through.  Keys
can't be added later, which suits snapshots that never change.
"""

from __future__ import annotations

import math

import numpy as np

from tessera.llm.words import mix

_HEAD = np.dtype([("seed", "<u8"), ("segment", "<u8"), ("starts", "<u8")])


def build(keys: np.ndarray) -> bytes:
    """A filter over ``keys`` (any order, repeats allowed)."""
    keys = np.unique(keys.astype(np.uint64))
    count = max(len(keys), 2)
    segment = 1 << min(18, int(math.log(count) / math.log(3.33) + 2.25))
    room = int(count * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(count)))
    starts = max(1, math.ceil(room / segment) - 2) * segment
    seed = 0
    while True:
        seed += 1
        head = np.array([(seed, segment, starts)], _HEAD)
        order = _peeled(_hashes(keys, head), head)
        if order is not None:
            break
    cells = np.zeros(starts + 2 * segment, np.uint8)
    for hashes, own in reversed(order):
        places = _places(hashes, head)
        cells[own] = 0
        cells[own] = _fingerprints(hashes) ^ np.bitwise_xor.reduce(cells[places], axis=0)
    return head.tobytes() + cells.tobytes()


def contains(blob: bytes, keys: np.ndarray) -> np.ndarray:
    """Which ``keys`` may be in the filter; those it was built from always are."""
    head = np.frombuffer(blob, _HEAD, 1)
    cells = np.frombuffer(blob, np.uint8, offset=_HEAD.itemsize)
    hashes = _hashes(keys.astype(np.uint64), head)
    found = np.bitwise_xor.reduce(cells[_places(hashes, head)], axis=0)
    return found == _fingerprints(hashes)


def _hashes(keys: np.ndarray, head: np.ndarray) -> np.ndarray:
    return mix(keys + mix(head["seed"]))


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes) & np.uint64(0xFF)).astype(np.uint8)


def _places(hashes: np.ndarray, head: np.ndarray) -> np.ndarray:
    """Three cells a key, one in each of three neighbouring segments."""
    segment, starts = head["segment"], head["starts"]
    first = ((hashes >> np.uint64(32)) * starts) >> np.uint64(32)
    inside = segment - np.uint64(1)
    second = (first + segment) ^ ((hashes >> np.uint64(18)) & inside)
    third = (first + segment * np.uint64(2)) ^ (hashes & inside)
    return np.stack([first, second, third]).astype(np.int64)


def _peeled(hashes: np.ndarray, head: np.ndarray) -> list | None:
    """Keys in layers, each with a cell no later key uses; None if keys are stuck."""
    size = int(head["starts"][0] + 2 * head["segment"][0])
    places = _places(hashes, head)
    used = np.bincount(places.ravel(), minlength=size)
    held = np.zeros(size, np.uint64)
    for row in places:
        np.bitwise_xor.at(held, row, hashes)
    order, left = [], len(hashes)
    alone = np.flatnonzero(used == 1)
    while len(alone):
        layer, at = np.unique(held[alone], return_index=True)
        order.append((layer, alone[at]))
        left -= len(layer)
        touched = _places(layer, head)
        np.subtract.at(used, touched.ravel(), 1)
        for row in touched:
            np.bitwise_xor.at(held, row, layer)
        touched = np.unique(touched)
        alone = touched[used[touched] == 1]
    return None if left else order
