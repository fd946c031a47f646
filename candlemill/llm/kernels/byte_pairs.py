"""Byte-pair merging using a segment tree over the ranks of adjacent pairs.

Each leaf corresponds to a position and stores ``rank * width + position`` for the pair starting
there. Each internal node stores the minimum of its children, so the root identifies the leftmost pair
with the lowest rank. A merge updates three leaves, and each update propagates up the tree once.
"""

import re
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Batched merging has higher per-step overhead than merging one piece, and breaks even at about this many pieces.
MIN_BATCH = 32
MAX_REMEMBERED_BYTES = 4_000_000


class Merges:
    """BPE merge rules as ``(left, right, merged)`` ids in rank order. Other pairs get the sentinel rank ``none``."""

    def __init__(
        self, byte_ids: Sequence[int], merges: Sequence[tuple[int, int, int]]
    ) -> None:
        left, right, self.merged = np.array(merges, np.int64).reshape(-1, 3).T
        self.byte_ids = np.array(byte_ids, np.int64)
        self.none = len(merges)
        keys = left << 32 | right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = np.append(
            keys[order], np.iinfo(np.int64).max
        ), np.append(order, self.none)
        self.rank_by_key = dict(zip(keys.tolist(), range(len(merges))))

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair. Pairs containing a negative id never match a rule."""
        keys = left << 32 | right
        indices = np.searchsorted(self.keys, keys)
        return np.where(self.keys[indices] == keys, self.ranks[indices], self.none)


def tree_width(length: int) -> int:
    """Return the smallest power of two that fits a piece plus the sentinel position that both its ends link to."""
    return 1 << length.bit_length()


def merge_piece(piece: bytes, merges: Merges) -> bytes:
    """Apply BPE merges to one piece in O(n log n) and return its token ids as packed 32-bit integers."""
    width = tree_width(len(piece))
    get_rank = merges.rank_by_key.get
    no_merge = merges.none
    ids = merges.byte_ids[np.frombuffer(piece, np.uint8)].tolist() + [-1] * (
        width - len(piece)
    )
    prev_pos = [width - 1, *range(width - 1)]
    next_pos = [*range(1, width), width - 1]
    tree = [0] * width + [
        get_rank(ids[pos] << 32 | ids[next_pos[pos]], no_merge) * width + pos
        for pos in range(width)
    ]
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while tree[1] < no_merge * width:
        rank, pos = divmod(tree[1], width)
        right_pos = next_pos[pos]
        ids[pos], ids[right_pos] = int(merges.merged[rank]), -1
        next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
        for leaf in (prev_pos[pos], pos, right_pos):
            node = width + leaf
            min_value = (
                get_rank(ids[leaf] << 32 | ids[next_pos[leaf]], no_merge) * width + leaf
            )
            while node and tree[node] != min_value:
                tree[node] = min_value
                node, min_value = node >> 1, min(min_value, tree[node ^ 1])
    return np.array([token for token in ids if token >= 0], np.int32).tobytes()


def merge_batch(pieces: Sequence[bytes], merges: Merges) -> list[bytes]:
    """Apply a vectorised :func:`merge_piece` to many pieces, with one array row and one tree per piece."""
    lengths = np.fromiter(map(len, pieces), int, len(pieces))
    width = tree_width(int(lengths.max()))
    positions = np.arange(width)
    ids = np.full((len(pieces), width), -1)
    ids[positions < lengths[:, None]] = merges.byte_ids[
        np.frombuffer(b"".join(pieces), np.uint8)
    ]
    prev_pos = np.tile((positions - 1) % width, (len(pieces), 1))
    next_pos = np.tile(np.minimum(positions + 1, width - 1), (len(pieces), 1))
    tree = np.hstack(
        [
            np.zeros_like(ids),
            merges.rank_of(ids, ids[:, next_pos[0]]) * width + positions,
        ]
    )
    for node in range(width - 1, 0, -1):
        tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])

    rows = np.arange(len(pieces))
    while len(rows := rows[tree[rows, 1] < merges.none * width]):
        rank, pos = np.divmod(tree[rows, 1], width)
        right_pos = next_pos[rows, pos]
        ids[rows, pos], ids[rows, right_pos] = merges.merged[rank], -1
        next_pos[rows, pos], prev_pos[rows, next_pos[rows, right_pos]] = (
            next_pos[rows, right_pos],
            pos,
        )
        leaves = np.stack([prev_pos[rows, pos], pos, right_pos])
        nodes = width + leaves
        tree[rows, nodes] = (
            merges.rank_of(ids[rows, leaves], ids[rows, next_pos[rows, leaves]]) * width
            + leaves
        )
        for _ in range(width.bit_length() - 1):
            tree[rows, nodes >> 1] = np.minimum(
                tree[rows, nodes], tree[rows, nodes ^ 1]
            )
            nodes >>= 1
    packed = ids[ids >= 0].astype(np.int32).tobytes()
    ends = (4 * (ids >= 0).sum(axis=1).cumsum()).tolist()
    return [packed[start:end] for start, end in zip([0, *ends], ends)]


class Encoder:
    """Encodes batches of texts, using a bounded per-task cache of merged pieces.

    For text within the Basic Multilingual Plane, ``bmp_regex`` splits like ``full_regex`` but is several times faster.
    """

    def __init__(
        self,
        merges: Merges,
        added_tokens: dict[str, int],
        bmp_regex: str,
        full_regex: str,
    ) -> None:
        self.merges = merges
        self.added = {
            token: np.int32(token_id).tobytes()
            for token, token_id in added_tokens.items()
        }
        self.narrow, self.wide, self.beyond_narrow = map(
            re.compile, (bmp_regex, full_regex, "[^\0-\uffff]")
        )
        added_token_regex = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self.added_token = re.compile(
            f"({added_token_regex})" if added_tokens else "(?!)"
        )
        self.known, self.known_bytes = dict(self.added), 0

    def _pieces(self, text: str) -> list[str]:
        pattern = (
            self.narrow
            if text.isascii() or not self.beyond_narrow.search(text)
            else self.wide
        )
        pieces = []
        for part in self.added_token.split(text):
            pieces += [part] if part in self.added else pattern.findall(part)
        return pieces

    def _learn(self, pieces: set[str]) -> None:
        by_width: dict[int, dict[str, bytes]] = {}
        for piece in pieces:
            encoded = piece.encode()
            by_width.setdefault(tree_width(len(encoded)), {})[piece] = encoded
        for batch in by_width.values():
            encoded = list(batch.values())
            is_small = len(batch) < MIN_BATCH
            merged = (
                [merge_piece(piece, self.merges) for piece in encoded]
                if is_small
                else merge_batch(encoded, self.merges)
            )
            self.known.update(zip(batch, merged))
            self.known_bytes += sum(map(len, encoded))

    def __call__(self, texts: list[str]) -> pa.Array:
        if self.known_bytes > MAX_REMEMBERED_BYTES:
            self.known, self.known_bytes = dict(self.added), 0
        pre_tokenized = [self._pieces(text) for text in texts]
        self._learn(set(chain.from_iterable(pre_tokenized)).difference(self.known))
        packed = [
            b"".join(map(self.known.__getitem__, pieces)) for pieces in pre_tokenized
        ]
        offsets = np.cumsum([0, *map(len, packed)]) // 4
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.frombuffer(b"".join(packed), np.int32)
        )


def decode(ids: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    """Decode each list of ids to text, skipping null and unknown ids and replacing invalid UTF-8 with U+FFFD."""
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    tokens = token_bytes.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(token_bytes)))
    )
    offsets = np.cumsum(
        [0, *ids.value_lengths().fill_null(0).to_numpy()], dtype=np.int32
    )
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens.fill_null(b"")), b""
    )
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )
