"""Vectorised 64-bit hashing of tokens and token pairs."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenHashes(NamedTuple):
    """Token hashes in input order, with the index of each token's source text in ``owners``."""

    hashes: np.ndarray
    owners: np.ndarray


def build_byte_classes(classify: Callable[[bytes], int]) -> bytes:
    """Build a byte class lookup table. A token is a maximal run of bytes of one non-zero class."""
    return bytes(classify(bytes([value])) for value in range(256))


WHITESPACE_BYTE_CLASSES = build_byte_classes(lambda byte: not byte.isspace())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def find_token_offsets(
    text: bytes, byte_classes: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each token in a text."""
    class_ids = np.frombuffer(b"\0" + text.translate(byte_classes) + b"\0", np.uint8)
    boundaries = np.flatnonzero(class_ids[1:] != class_ids[:-1])
    start_indices = np.flatnonzero(class_ids[boundaries + 1])
    return boundaries[start_indices], boundaries[start_indices + 1]


def hash_tokens(
    texts: Sequence[bytes], byte_classes: bytes, stem_bytes: int | None = None
) -> TokenHashes:
    """Hash each token, or its first ``stem_bytes`` bytes. ``byte_classes`` must map space to 0."""
    joined = b" ".join([*texts, b" " * 8])
    starts, ends = find_token_offsets(joined, byte_classes)
    if stem_bytes:
        ends = np.minimum(ends, starts + stem_bytes)
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(starts.searchsorted(text_ends), prepend=0)
    )

    # Read each token in 8-byte lanes and hash each lane with its distance from the token's end.
    lane_counts = (ends - starts + 7) >> 3
    first_lanes = np.cumsum(lane_counts) - lane_counts
    offsets = np.repeat(starts - 8 * first_lanes, lane_counts) + 8 * np.arange(
        lane_counts.sum()
    )
    remaining = np.repeat(ends, lane_counts) - offsets
    sliding_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    lanes = sliding_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    lane_hashes = mix64(mix64(lanes) + remaining.view(np.uint64) * _GOLDEN_GAMMA)
    return TokenHashes(np.add.reduceat(lane_hashes, first_lanes), text_indices)


def hash_token_pairs(tokens: TokenHashes, distance: int) -> TokenHashes:
    """Hash token pairs ``distance`` apart in the same text: 1 for bigrams, more for skip-grams."""
    first = tokens.hashes[:-distance]
    second = tokens.hashes[distance:]
    is_same_text = tokens.owners[:-distance] == tokens.owners[distance:]
    hashes = mix64(first * _GOLDEN_GAMMA + second + np.uint64(distance))
    return TokenHashes(hashes[is_same_text], tokens.owners[distance:][is_same_text])


def count_features_per_text(
    text_indices: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted distinct (text, feature) pairs with counts. Features must be below 2**31."""
    pairs, counts = np.unique(text_indices << 32 | features, return_counts=True)
    return (pairs >> 32).astype(np.int32), pairs.astype(np.int32), counts
