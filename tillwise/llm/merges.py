"""Byte-pair encoding (BPE) tokenisation with a SentencePiece vocabulary.

A text starts as one symbol per character. A priority queue holds every adjacent pair of symbols that forms
a vocabulary piece, ordered by the piece's score and then from left to right. The top pair is merged and the
pairs that the new symbol forms with its neighbours are enqueued, until the queue is empty.

No merge can span two characters that are never adjacent in a piece. Texts are split at those boundaries
into segments, mostly words, and each distinct segment in a batch is encoded only once.
"""

import heapq
from array import array
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tillwise.llm.batches import lengths_to_offsets

# Segments up to this length are merged together with vectorised operations; longer ones each use a heap.
SHORT_SEGMENT = 64

_NUM_CODE_POINTS = 0x110000
_NEIGHBOUR_SLOTS = 2**22
_NO_PIECE = -1
_NO_MERGE_RANK = 2**31 - 1


class MergeTable:
    """The BPE merge rules derived from a SentencePiece vocabulary.

    A symbol is a piece id or, for an out-of-vocabulary character, its code point plus the
    vocabulary size.
    """

    def __init__(self, model: SentencePieceProcessor) -> None:
        self._size = model.get_piece_size()
        self._unknown = model.unk_id()
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = {
            model.id_to_piece(i): i
            for i in range(self._size)
            if not any(check(i) for check in special_checks)
        }
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._byte_ids = byte_ids if all(map(model.is_byte, byte_ids)) else None

        self._symbols = np.arange(
            self._size, self._size + _NUM_CODE_POINTS, dtype=np.int32
        )
        self._merges = {}
        for piece, piece_id in ids.items():
            if len(piece) == 1:
                self._symbols[ord(piece)] = piece_id
            for split in range(1, len(piece)):
                if piece[:split] in ids and piece[split:] in ids:
                    self._merges[ids[piece[:split]] << 32 | ids[piece[split:]]] = (
                        piece_id
                    )
        self._pairs = pd.Index(list(self._merges), dtype=np.int64)
        # _merged and _ranks end with a sentinel, which index -1 (a pair with no merge) resolves to.
        self._merged = np.array([*self._merges.values(), _NO_PIECE])
        scores = np.array([model.get_score(i) for i in range(self._size)])
        self._ranks = np.append(
            np.unique(-scores, return_inverse=True)[1], _NO_MERGE_RANK
        )

        char_pairs = _to_code_points(
            [piece[i : i + 2] for piece in ids for i in range(len(piece) - 1)]
        )
        self._may_join = np.zeros(_NEIGHBOUR_SLOTS, bool)
        self._may_join[_hash_char_pairs(char_pairs[::2], char_pairs[1::2])] = True

    def encode(self, normalised_texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token ids of each text. Texts must already be normalised by the model."""
        code_points = _to_code_points(normalised_texts)
        text_offsets = lengths_to_offsets([len(text) for text in normalised_texts])
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._may_join[
            _hash_char_pairs(code_points[:-1], code_points[1:])
        ]
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)

        buffers = [
            None,
            pa.py_buffer(offsets * code_points.itemsize),
            pa.py_buffer(code_points),
        ]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        encoded = self._encode_segments(segments.dictionary).take(segments.indices)
        text_ends = encoded.offsets.to_numpy()[
            np.searchsorted(offsets, text_offsets[1:])
        ]
        ids_per_text = np.split(encoded.values.to_numpy(), text_ends)[:-1]
        return (
            ids_per_text
            if self._byte_ids
            else [self._with_single_unknowns(ids) for ids in ids_per_text]
        )

    def _encode_segments(self, segments: pa.LargeBinaryArray) -> pa.LargeListArray:
        _, offsets_buffer, data_buffer = segments.buffers()
        lengths = (
            np.diff(np.frombuffer(offsets_buffer, np.int64, len(segments) + 1)) // 4
        )
        offsets = lengths_to_offsets(lengths)
        symbols = self._symbols[
            np.frombuffer(data_buffer, np.uint32, offsets[-1])
        ].astype(np.int64)
        segment_ids = np.repeat(np.arange(len(segments)), lengths)

        is_short = lengths[segment_ids] <= SHORT_SEGMENT
        results = self._merge_side_by_side(symbols[is_short], segment_ids[is_short])
        for segment_id in np.flatnonzero(lengths > SHORT_SEGMENT):
            merged = self._merge_by_heap(
                symbols[offsets[segment_id] : offsets[segment_id + 1]].tolist()
            )
            results.append((np.array(merged), np.full(len(merged), segment_id)))
        symbols, segment_ids = map(np.concatenate, zip(*results))
        order = np.argsort(segment_ids, kind="stable")
        ids, segment_ids = self._spell_out_unknowns(symbols[order], segment_ids[order])
        lengths = np.bincount(segment_ids, minlength=len(segments))
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), ids.astype(np.int32)
        )

    def _merge_side_by_side(
        self, symbols: np.ndarray, segment_ids: np.ndarray
    ) -> list[tuple[np.ndarray, ...]]:
        """Run vectorised BPE, one merge per segment per pass. Return (symbols, segment ids) pairs."""
        finished = [(symbols[:0], segment_ids[:0])]
        candidates = self._pieces_at(np.arange(len(symbols)), symbols, segment_ids)
        while len(symbols):
            starts = np.flatnonzero(np.diff(segment_ids, prepend=-1))
            best_merges = np.minimum.reduceat(
                self._ranks[candidates] << 32 | np.arange(len(symbols)), starts
            )
            has_merge = best_merges >> 32 != _NO_MERGE_RANK
            left_idx = best_merges[has_merge] & 0xFFFFFFFF
            symbols[left_idx] = candidates[left_idx]

            is_active = np.repeat(has_merge, np.diff(starts, append=len(symbols)))
            finished.append((symbols[~is_active], segment_ids[~is_active]))
            is_active[left_idx + 1] = False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[left_idx] = is_stale[left_idx - 1] = True
            remaining = np.flatnonzero(is_active)
            symbols = symbols[remaining]
            segment_ids = segment_ids[remaining]
            candidates = candidates[remaining]
            stale_idx = np.flatnonzero(is_stale[remaining])
            candidates[stale_idx] = self._pieces_at(stale_idx, symbols, segment_ids)
        return finished

    def _pieces_at(
        self, left_idx: np.ndarray, symbols: np.ndarray, segment_ids: np.ndarray
    ) -> np.ndarray:
        """Return the piece each indexed symbol forms with the next one in its segment, or ``_NO_PIECE``."""
        right_idx = np.minimum(left_idx + 1, len(symbols) - 1)
        pieces = self._merged[
            self._pairs.get_indexer(symbols[left_idx] << 32 | symbols[right_idx])
        ]
        return np.where(
            (right_idx > left_idx) & (segment_ids[left_idx] == segment_ids[right_idx]),
            pieces,
            _NO_PIECE,
        )

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Run BPE on one long segment using a heap. Entries made stale by a merge are skipped when popped."""
        end = len(symbols)
        next_idx = array("i", range(1, end + 2))
        prev_idx = array("i", range(-1, end))
        heap = []

        def get_merged_piece(left: int) -> int:
            if left < 0 or symbols[left] == _NO_PIECE or next_idx[left] == end:
                return _NO_PIECE
            return self._merges.get(
                symbols[left] << 32 | symbols[next_idx[left]], _NO_PIECE
            )

        def push_candidate(left: int) -> None:
            if (piece := get_merged_piece(left)) != _NO_PIECE:
                heapq.heappush(heap, int(self._ranks[piece]) << 32 | left)

        for left in range(end):
            push_candidate(left)
        while heap:
            rank, left = divmod(heapq.heappop(heap), 2**32)
            if self._ranks[piece := get_merged_piece(left)] == rank:
                right = next_idx[left]
                symbols[left], symbols[right] = piece, _NO_PIECE
                next_idx[left] = next_idx[right]
                prev_idx[next_idx[right]] = left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return [symbol for symbol in symbols if symbol != _NO_PIECE]

    def _spell_out_unknowns(
        self, symbols: np.ndarray, segment_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace out-of-vocabulary characters with byte fallback ids if available, else the unknown id."""
        is_unknown = symbols >= self._size
        if not self._byte_ids:
            return np.where(is_unknown, self._unknown, symbols), segment_ids
        utf8_chars = [
            chr(code_point).encode()
            for code_point in (symbols[is_unknown] - self._size).tolist()
        ]
        widths = np.ones(len(symbols), np.int64)
        widths[is_unknown] = [len(char_bytes) for char_bytes in utf8_chars]
        ids = np.repeat(symbols, widths)
        ids[ids >= self._size] = [
            self._byte_ids[byte] for char_bytes in utf8_chars for byte in char_bytes
        ]
        return ids, np.repeat(segment_ids, widths)

    def _with_single_unknowns(self, ids: np.ndarray) -> np.ndarray:
        """Collapse consecutive unknown ids into one."""
        return ids[(ids != self._unknown) | (np.diff(ids, prepend=-1) != 0)]


def _to_code_points(texts: Sequence[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)


def _hash_char_pairs(left_chars: np.ndarray, right_chars: np.ndarray) -> np.ndarray:
    """Hash character pairs. A collision only skips a segment boundary, which does not affect the output."""
    return (left_chars * np.uint32(40_503) + right_chars) & np.uint32(
        _NEIGHBOUR_SLOTS - 1
    )
