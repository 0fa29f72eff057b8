"""Words and word windows of whole texts as 64-bit hashes, a batch at a time.

A word is a run of bytes other than the ASCII white-space characters (space
and 0x09 to 0x0D).  Texts arrive as Arrow columns; their UTF-8 bytes are hashed
by array operations, so no Python object is made per word.  A word's hash is a
polynomial over its bytes modulo 2**64, finished by a bit mixer; a window's is
the same polynomial over word hashes, taken from prefix sums, so its cost does
not depend on the window's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that a step works on; longer texts are still taken whole.
SLICE_BYTES = 4 << 20
#: The same for steps that run one after another in the same workers, which keep what
#: they once took.
SMALL_SLICE_BYTES = 1 << 20
_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SPACES = [0x20, *range(0x09, 0x0E)]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


_is_space = np.zeros(256, bool)
_is_space[_SPACES] = True
_codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_codes[_SPACES] = 0
_folded = _codes.copy()
_folded[ord("A") : ord("Z") + 1] = _codes[ord("a") : ord("z") + 1]
_tables: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, ``count`` of each at least."""
    if len(_tables["up"]) < count:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(count, _BLOCK), base, np.uint64)
            steps[0] = 1
            _tables[name] = np.cumprod(steps)
    return _tables["up"], _tables["down"]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about ``limit`` bytes of text."""
    size = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(size, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), batch.num_rows]
    for start, stop in zip(cuts, cuts[1:], strict=False):
        if stop > start:
            yield batch.slice(start, stop - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not data or not len(ends):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def word_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where words start in the bytes; a text's end also ends a word."""
    letters = ~_is_space[data]
    starts = letters.copy()
    starts[1:] &= ~letters[:-1]
    edges = texts[texts < len(data)]
    starts[edges] = letters[edges]
    return np.flatnonzero(starts)


def word_hashes(texts: pa.Array, *, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in a row, and the first word of each.

    The second array has one entry more than there are texts.  ``fold_case``
    treats A to Z as a to z.  NULL counts as an empty text.
    """
    data, edges = text_bytes(texts)
    starts = word_starts(data, edges)
    table = _folded if fold_case else _codes
    hashes = np.empty(len(starts), np.uint64)
    low = 0
    while low < len(starts):
        begin = starts[low]
        high = max(low + 1, int(np.searchsorted(starts, begin + _BLOCK)))
        stop = starts[high] if high < len(starts) else len(data)
        up, down = _powers(stop - begin)
        at = starts[low:high] - begin
        weighted = table[data[begin:stop]] * up[: stop - begin]
        hashes[low:high] = np.add.reduceat(weighted, at) * down[at]
        low = high
    return mix(hashes), np.searchsorted(starts, edges)


def prefix_sums(words: np.ndarray) -> np.ndarray:
    """Running sums from which :func:`span_hashes` reads any span."""
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers(len(words) + 1)[0][: len(words)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the word spans from ``starts`` up to, without, ``ends``."""
    return mix((sums[ends] - sums[starts]) * _powers(len(sums))[1][starts])


def shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every window of ``size`` words within a text, and each text's first one.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    count = np.diff(first)
    made = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    edges = np.concatenate([[0], np.cumsum(made)])
    starts = np.arange(edges[-1]) + np.repeat(first[:-1] - edges[:-1], made)
    ends = np.minimum(starts + size, np.repeat(first[1:], made))
    return span_hashes(prefix_sums(words), starts, ends), edges


def signed(values: np.ndarray) -> pa.Array:
    """Hashes as Spark's ``long``."""
    return pa.array(values.view(np.int64))
