"""Vectorized hashing of sliding word windows over batches of text."""

import numpy as np
from xxhash import xxh64_intdigest

from gridlake.runtime.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# SplitMix64 constants: odd 64-bit multipliers with well-distributed bits.
_MULTIPLIERS = np.array(
    [0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15], np.uint64
)
_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def find_word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop byte offsets of words delimited by ASCII whitespace."""
    byte_values = np.frombuffer(text, np.uint8)
    is_word_byte = (byte_values != 32) & ((byte_values < 9) | (byte_values > 13))
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def hash_words(text: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each word in vectorized eight-byte steps. Rare long words are hashed individually."""
    uint64_view = np.ndarray(len(text) + 1, np.uint64, text + bytes(8), strides=1)
    lengths = stops - starts
    hashes = mix_hashes(lengths.astype(np.uint64))
    pending_indices = np.arange(len(starts))
    for offset in range(0, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending_indices] - offset
        chunks = uint64_view[starts[pending_indices] + offset] & _LOW_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        hashes[pending_indices] = mix_hashes(
            mix_hashes(hashes[pending_indices] ^ chunks)
        )
        pending_indices = pending_indices[remaining_bytes > 8]
    for index in pending_indices:
        hashes[index] = xxh64_intdigest(text[starts[index] : stops[index]])
    return hashes


def window_hashes(words: np.ndarray, length: int, family: int) -> np.ndarray:
    """Hash each window of `length` words by recursively combining its halves. Hash families 0 and 1 are independent."""
    if length == 1:
        return mix_hashes(words * _MULTIPLIERS[family])
    half_hashes = window_hashes(words, length - length // 2, family)
    return mix_hashes(
        half_hashes[: -(length // 2)] * _MULTIPLIERS[family]
        + half_hashes[length // 2 :]
    )


def mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _MULTIPLIERS[2]
    values ^= values >> np.uint64(29)
    return values
