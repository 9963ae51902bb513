"""Byte-level BPE tokenizer that uses dynamic programming over prefixes and a token rank file.

Any contiguous run of tokens in a BPE encoding is also the encoding of its own bytes. Therefore, of
all tokens that end a byte prefix, exactly one can follow the last token of the preceding prefix.
The last-token table has one entry per byte and represents the encodings of all prefixes. Token ids
are recovered by backtracking, and an append or edit only recomputes the entries near the change
(Berglund and van der Merwe, "Formalizing BPE tokenization", NCMA 2023).

The column functions are row-wise: duplicate rows get the same result, other columns are ignored
and an empty DataFrame stays empty. Null text is treated as an empty string. Texts of any length are
processed in linear time without truncation. Special tokens are not supported.
"""

import base64
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain
from os.path import commonprefix
from pathlib import Path
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.llm.batches import map_texts, encode_utf8, values_of

# Pre-tokenizes a text into pieces that are encoded separately. Matches must cover the whole text.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Per-task limits: entries in each of the piece and token pair caches, and characters per piece.
CACHE_ENTRIES = 500_000
CACHED_PIECE_LENGTH = 64


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id, the pair of ids behind each merged token, and the split pattern."""

    tokens: dict[int, bytes]
    parts: dict[int, tuple[int, int]]
    pattern: str


def load_vocabulary(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Load a local ``.tiktoken`` file with one base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return build_vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
    )


def build_vocabulary(
    ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Reconstruct the merges from token ranks; raise ``ValueError`` if no merge sequence fits."""
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError("Every single byte must be a token.")
    tokens = {rank: token for token, rank in ranks.items()}
    known_ranks = {token: rank for token, rank in ranks.items() if len(token) == 1}
    parts, merge_ranks = {}, {}
    for rank, token in sorted(item for item in tokens.items() if len(item[1]) > 1):
        splits = (
            (known_ranks.get(token[:i]), known_ranks.get(token[i:]))
            for i in range(1, len(token))
        )
        pair = next(
            (
                p
                for p in splits
                if None not in p and _is_valid_token_pair(parts, merge_ranks, *p)
            ),
            None,
        )
        if pair is None:
            raise ValueError(f"Token {rank} is not the merge of two earlier tokens.")
        known_ranks[token], parts[rank], merge_ranks[pair] = rank, pair, rank
    return Vocabulary(tokens, parts, pattern)


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode a text column as arrays of token ids."""
    return map_texts(text, lambda: _Encoder(vocabulary).encode_all, "array<int>")


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes; return null if the array is null or has a null or unknown id."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(partial(_decode_batch, _build_decode_table(vocabulary)), batches)

    return F.arrow_udf(decode_batches, "binary")(ids)


def round_trip(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a text's token ``ids`` and ``decoded`` bytes, using one Python worker, not two."""

    def make_batch_fn() -> Callable[[list[bytes]], pa.Array]:
        encoder = _Encoder(vocabulary)
        decode_table = _build_decode_table(vocabulary)

        def encode_and_decode(texts: list[bytes]) -> pa.Array:
            ids = encoder.encode_all(texts)
            decoded = _decode_batch(decode_table, ids)
            return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        return encode_and_decode

    return map_texts(text, make_batch_fn, "struct<ids array<int>, decoded binary>")


def build_last_token_table(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return, for each byte of a text, the last token of the piece prefix ending at that byte."""
    return update_last_token_table(
        F.lit(""), F.array().cast("array<int>"), text, vocabulary
    )


def update_last_token_table(
    old_text: Column | str,
    old_table: Column | str,
    new_text: Column | str,
    vocabulary: Vocabulary,
) -> Column:
    """Incrementally update a text's last-token table after an append or edit.

    Only entries from the first changed byte to the end of the last changed piece are recomputed.
    The table is rebuilt if it is null or its length differs from the old text's byte length.
    """

    def update_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encoder = _Encoder(vocabulary)
        for columns in batches:
            tables = (encoder.revise(*row) for row in zip(*map(values_of, columns)))
            yield pa.array(
                [np.array(table, np.int32) for table in tables], pa.list_(pa.int32())
            )

    return F.arrow_udf(update_batches, "array<int>")(
        encode_utf8(old_text), old_table, encode_utf8(new_text)
    )


def ids_from_last_tokens(table: Column | str, vocabulary: Vocabulary) -> Column:
    """Recover the token ids from a last-token table. A null table yields an empty array."""
    tokens = vocabulary.tokens

    def backtrack_batch(tables: pa.Array) -> pa.Array:
        ids = (_backtrack_token_ids(table or [], tokens) for table in values_of(tables))
        return pa.array([np.array(row, np.int32) for row in ids], pa.list_(pa.int32()))

    return F.arrow_udf(backtrack_batch, "array<int>")(table)


def _is_valid_token_pair(parts: dict, merge_ranks: dict, left: int, right: int) -> bool:
    """Check whether BPE encodes the concatenated bytes of two tokens as exactly that pair.

    Undoes their merges in reverse order. The pair is invalid if, at any step, the tokens on either
    side of the boundary have a merge that takes priority over the one just undone.
    """
    rank_limit = math.inf
    while merge_ranks.get((left, right), math.inf) >= rank_limit:
        if left in parts and (left > right or right not in parts):
            rank_limit, left = left, parts[left][1]
        elif right in parts:
            # Equal-rank merges apply left to right, so the boundary merge also wins a tie.
            rank_limit, right = right + 1, parts[right][0]
        else:
            return True
    return False


def _build_decode_table(vocabulary: Vocabulary) -> pa.Array:
    """Build an id-to-bytes lookup table with a trailing null entry for unknown ids."""
    return pa.array(
        map(vocabulary.tokens.get, range(max(vocabulary.tokens) + 2)), pa.binary()
    )


def _decode_batch(spellings: pa.Array, lists: pa.ListArray) -> pa.Array:
    ids = lists.flatten().fill_null(-1).to_numpy()
    unknown_id = len(spellings) - 1
    token_bytes = spellings.take(
        np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
    )
    offsets = pc.subtract(lists.offsets, lists.offsets[0])
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, token_bytes, mask=lists.is_null()), b""
    )


def _backtrack_token_ids(table: Sequence[int], tokens: dict[int, bytes]) -> list[int]:
    ids, end = [], len(table)
    while end > 0:
        ids.append(table[end - 1])
        end -= len(tokens[ids[-1]])
    return ids[::-1]


class _Encoder(dict):
    """Per-task encoder that also acts as a cache mapping each piece to its packed token ids."""

    def __init__(self, vocabulary: Vocabulary):
        self.tokens = vocabulary.tokens
        parts = vocabulary.parts
        self.longest = max(map(len, self.tokens.values()))
        self.split = regex.compile(vocabulary.pattern).findall
        merge_ranks = {pair: rank for rank, pair in parts.items()}
        self.stay_apart = lru_cache(CACHE_ENTRIES)(
            lambda *pair: _is_valid_token_pair(parts, merge_ranks, *pair)
        )
        self.matcher = ahocorasick.Automaton()
        for rank, token in self.tokens.items():
            self.matcher.add_word(token.decode("latin-1"), (rank, len(token)))
        self.matcher.make_automaton()

    def __missing__(self, piece: str) -> bytes:
        ids = _backtrack_token_ids(self.extend([], piece.encode()), self.tokens)
        packed = pack(f"{len(ids)}i", *ids)
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        if len(piece) <= CACHED_PIECE_LENGTH:
            self[piece] = packed
        return packed

    def extend(self, table: list[int], piece: bytes) -> list[int]:
        """Extend the last-token table of a prefix of ``piece`` in place to cover the full piece."""
        scan_start = max(len(table) - self.longest, 0)
        is_valid_pair = self.stay_apart
        for end, (token, length) in self.matcher.iter(
            piece.decode("latin-1"), scan_start
        ):
            if end == len(table) and (
                length > end or is_valid_pair(table[end - length], token)
            ):
                table.append(token)
        return table

    def pieces(self, text: bytes) -> list[str]:
        return self.split(text.decode(errors="replace"))

    def encode_all(self, texts: list[bytes]) -> pa.Array:
        packed = [b"".join(map(self.__getitem__, self.pieces(text))) for text in texts]
        offsets = np.cumsum([0, *map(len, packed)], dtype=np.int32) // 4
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )

    def revise(
        self, old_text: bytes, old_table: list[int] | None, new_text: bytes
    ) -> list[int]:
        old_pieces, new_pieces = (
            [piece.encode() for piece in self.pieces(t)] for t in (old_text, new_text)
        )
        if old_table is None or len(old_table) != sum(map(len, old_pieces)):
            old_pieces, old_table = [], []
        prefix = commonprefix([old_pieces, new_pieces])
        old_pieces = old_pieces[len(prefix) :]
        new_pieces = new_pieces[len(prefix) :]
        suffix = commonprefix([old_pieces[::-1], new_pieces[::-1]])
        start = sum(map(len, prefix))
        stop = len(old_table) - sum(map(len, suffix))

        changed = new_pieces[: len(new_pieces) - len(suffix)]
        tables = [[] for _ in changed]
        if changed and old_pieces:
            tables[0] = old_table[
                start : start + len(commonprefix([old_pieces[0], changed[0]]))
            ]
        recomputed = chain.from_iterable(map(self.extend, tables, changed))
        return [*old_table[:start], *recomputed, *old_table[stop:]]
