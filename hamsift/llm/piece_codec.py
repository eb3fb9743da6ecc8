"""Vectorized SentencePiece BPE encoding and decoding that matches the library's output.

Each round finds the best pair in every word with a segmented minimum, applies the merges to all
words at once, and drops finished words from the flat arrays.
"""

import heapq
import re
from collections.abc import Callable
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hamsift.errors import InputError
from hamsift.llm.arrays import (
    MEGABYTE,
    WordCache,
    as_lists,
    decode_code_points,
    count_per_row,
    split_at_word_starts,
    lengths_to_offsets,
    pack,
    unpack,
)
from hamsift.llm.frames import map_texts

SPACE_MARK = "▁"
# Each merge in a word takes one round. Above this length, a heap gives the same result faster.
MAX_ROUND_SYMBOLS = 256

_DELETED_SYMBOL = -1
_VALIDATION_TEXTS = (
    "  Unbelievable ﬁndings:  12 ½\tapples\n",
    "Ünïcödé 漢字 \U000e0001 thethethe ",
)


def encode_pieces(text: Column | str, codec: "PieceCodec") -> Column:
    """Encode text as token ids, without truncation, BOS/EOS ids or a shuffle.

    Null or empty text yields an empty array. Ties between merges go to the leftmost pair. Rows are
    encoded independently, so duplicates get the same ids, other columns are ignored and empty input
    yields empty output.
    """
    return map_texts(text, codec.encoder, "array<int>", 4 * MEGABYTE)


def decode_pieces(ids: Column | str, codec: "PieceCodec") -> Column:
    """Decode token ids. A null array yields an empty string; null or unknown ids give ``<unk>``."""

    @F.arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return codec.decode(id_lists)

    return decode_batch(ids)


def encode_and_decode(text: Column | str, codec: "PieceCodec") -> Column:
    """Round-trip text in one pass, returning a struct of ``token_ids`` and ``decoded`` text."""

    def create_round_trip() -> Callable[[pa.Array], pa.Array]:
        encode = codec.encoder()

        def round_trip(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            return pa.StructArray.from_arrays(
                [ids, codec.decode(ids)], ["token_ids", "decoded"]
            )

        return round_trip

    return map_texts(
        text, create_round_trip, "token_ids array<int>, decoded string", 4 * MEGABYTE
    )


def load_codec(model_path: str) -> "PieceCodec":
    """Load a BPE model, which must use byte fallback, a dummy prefix and no normalization."""
    model = SentencePieceProcessor(model_file=model_path)
    ids = list(range(len(model)))
    masks = [model.is_byte(ids), model.is_control(ids), model.is_unknown(ids)]
    if sum(masks[0]) == 256 and not any(model.is_unused(ids)):
        unk_text = model.decode([model.unk_id()])
        codec = PieceCodec(
            model.id_to_piece(ids), model.get_score(ids), *np.array(masks), unk_text
        )
        if codec.encoder()(pa.array(_VALIDATION_TEXTS)).to_pylist() == model.encode(
            list(_VALIDATION_TEXTS)
        ):
            return codec
    raise InputError(
        f"{model_path} is no BPE model with byte fallback that keeps text as it is."
    )


class PieceCodec:
    """BPE codec backed by lookup tables. The id ``len(pieces)`` is the sentinel for no merge."""

    def __init__(
        self,
        pieces: list[str],
        scores: list[float],
        is_byte: np.ndarray,
        is_control: np.ndarray,
        is_unknown: np.ndarray,
        unknown_text: str,
    ):
        self._no_pair = len(pieces)
        self._unknown_id = int(is_unknown.argmax())
        self._is_byte = is_byte
        self._is_control = is_control
        # Pieces with equal scores share a rank, so ties go to the leftmost pair.
        self._ranks = np.append(
            np.unique(np.negative(scores), return_inverse=True)[1], len(pieces)
        )

        normal_ids = np.flatnonzero(~(is_byte | is_control | is_unknown)).tolist()
        vocab = {pieces[i].replace(SPACE_MARK, " "): i for i in normal_ids}
        self._letters = _IntLookupTable(
            {ord(text): i for text, i in vocab.items() if len(text) == 1}
        )
        self._merges = _IntLookupTable(
            {
                vocab[text[:split]] << 32 | vocab[text[split:]]: i
                for text, i in vocab.items()
                for split in range(1, len(text))
                if text[:split] in vocab and text[split:] in vocab
            }
        )
        bigrams = {pair for text in vocab for pair in pairwise(text)}
        self._neighbours = _IntLookupTable(
            {vocab[a] << 32 | vocab[b]: 1 for a, b in bigrams}
        )

        id_to_byte = {
            i: bytes.fromhex(pieces[i][3:5]) for i in np.flatnonzero(is_byte).tolist()
        }
        self._byte_ids = np.array(sorted(id_to_byte, key=id_to_byte.get), np.int32)
        surfaces = {i: text.encode() for text, i in vocab.items()} | id_to_byte
        surfaces[self._unknown_id] = unknown_text.encode()
        self._surfaces = pa.array([surfaces.get(i, b"") for i in range(len(pieces))])
        self._has_prefix = np.array([piece.startswith(SPACE_MARK) for piece in pieces])
        self._splits_at_spaces = all(a == " " for a, b in bigrams if b == " ")

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """Return a function that encodes texts as token ids, caching each distinct word."""
        cache = WordCache(self._encode_words)

        def encode(texts: pa.Array) -> pa.ListArray:
            data, offsets = unpack(pc.replace_substring(texts, SPACE_MARK, " "))
            has_text = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][has_text], ord(" "))
            is_space = data == ord(" ")
            is_word_start = is_space & ~np.roll(is_space, 1) & self._splits_at_spaces
            words = split_at_word_starts(
                data, offsets + lengths_to_offsets(has_text), is_word_start
            )
            return as_lists(*cache.joined(words, np.int32))

        return encode

    def decode(self, id_lists: pa.Array) -> pa.StringArray:
        """Decode each list of token ids to text."""
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._no_pair), ids, self._unknown_id)
        data, piece_offsets = unpack(self._surfaces.take(ids))
        text_offsets = piece_offsets[offsets]

        # Strip the dummy prefix space, added during encoding, from the first non-empty piece.
        has_prefix = np.diff(text_offsets) > 0
        first_idx = (
            np.searchsorted(piece_offsets, text_offsets[:-1][has_prefix], side="right")
            - 1
        )
        has_prefix[has_prefix] = self._has_prefix[ids[first_idx]]
        data = np.delete(data, text_offsets[:-1][has_prefix])
        texts = pack(data, text_offsets - lengths_to_offsets(has_prefix))

        has_control_after_byte = (
            self._is_byte[ids[:-1]] & self._is_control[ids[1:]]
        ).any()
        if not has_control_after_byte and _is_utf8(texts):
            return texts.view(pa.string())
        rows = zip(pairwise(offsets), has_prefix.tolist(), strict=True)
        return pa.array(
            [
                self._decode_stray_bytes(ids[a:b])[prefix_len:]
                for (a, b), prefix_len in rows
            ]
        )

    def _decode_stray_bytes(self, ids: np.ndarray) -> str:
        """Decode each run of byte pieces separately, replacing each invalid byte with U+FFFD."""
        pieces = zip(
            self._is_byte[ids], self._surfaces.take(ids).to_pylist(), strict=True
        )
        runs = (
            b"".join(text for _, text in run)
            for _, run in groupby(pieces, lambda p: p[0])
        )
        escaped = "".join(run.decode(errors="surrogateescape") for run in runs)
        return re.sub("[\udc80-\udcff]", "�", escaped)

    def _encode_words(self, words: pa.Array) -> pa.BinaryArray:
        symbols, offsets = self._spell(words)
        # No merge can span a character bigram that occurs in no piece, so split words there.
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self._neighbours.get(_pair_keys(symbols[:-1], symbols[1:]), 0) == 0
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        lengths = np.diff(bounds)

        is_short = lengths <= MAX_ROUND_SYMBOLS
        short_mask = np.repeat(is_short, lengths)
        symbols[short_mask] = self._merge_in_rounds(
            symbols[short_mask], lengths[is_short]
        )
        for start, end in zip(
            bounds[:-1][~is_short], bounds[1:][~is_short], strict=True
        ):
            symbols[start:end] = self._merge_by_heap(symbols[start:end].tolist())
        keep_mask = symbols != _DELETED_SYMBOL
        return pack(
            symbols[keep_mask], lengths_to_offsets(count_per_row(keep_mask, offsets))
        )

    def _spell(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Map each character to a symbol, using byte fallback for out-of-vocabulary characters."""
        data, offsets = unpack(words)
        is_first_byte = data & 0xC0 != 0x80
        char_ids = self._letters.get(decode_code_points(words)[0], _DELETED_SYMBOL)[
            np.cumsum(is_first_byte) - 1
        ]
        is_symbol = is_first_byte | (char_ids == _DELETED_SYMBOL)
        symbols = np.where(char_ids == _DELETED_SYMBOL, self._byte_ids[data], char_ids)
        return symbols[is_symbol], lengths_to_offsets(count_per_row(is_symbol, offsets))

    def _merge_in_rounds(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply BPE merges to concatenated words, storing each piece at its first symbol."""
        result = np.full_like(symbols, _DELETED_SYMBOL)
        indices = np.arange(len(symbols))
        starts = lengths_to_offsets(lengths)[:-1]
        merged = self._merged(symbols, np.roll(symbols, -1))
        merged[starts + lengths - 1] = self._no_pair
        while len(symbols):
            sort_keys = self._ranks[merged] << 32 | np.arange(len(symbols))
            best = np.minimum.reduceat(sort_keys, starts) & 0xFFFFFFFF
            is_active = merged[best] != self._no_pair
            keep_mask = np.repeat(is_active, lengths)
            result[indices[~keep_mask]] = symbols[~keep_mask]

            best = best[is_active]
            symbols[best] = merged[best]
            keep_mask[best + 1] = False
            pos_in_word = best - starts[is_active]
            lengths = lengths[is_active] - 1
            symbols = symbols[keep_mask]
            merged = merged[keep_mask]
            indices = indices[keep_mask]
            starts = lengths_to_offsets(lengths)[:-1]

            best = starts + pos_in_word
            merged[best] = self._no_pair
            changed = np.concatenate(
                [best[pos_in_word > 0] - 1, best[pos_in_word < lengths - 1]]
            )
            merged[changed] = self._merged(symbols[changed], symbols[changed + 1])
        return result

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Apply BPE merges to one long word using a heap. Equivalent to ``_merge_in_rounds``."""
        merges = self._merges.entries
        ranks = self._ranks
        end = len(symbols)
        prev_idx = list(range(-1, end))
        next_idx = list(range(1, end + 1))
        heap = []

        def push_candidate(left: int) -> None:
            if left >= 0 and (right := next_idx[left]) < end:
                piece = merges.get(symbols[left] << 32 | symbols[right])
                if piece is not None:
                    heapq.heappush(
                        heap, (int(ranks[piece]), left, right, symbols[right], piece)
                    )

        for left in range(end):
            push_candidate(left)
        while heap:
            _, left, right, right_symbol, piece = heapq.heappop(heap)
            if symbols[left] != _DELETED_SYMBOL and symbols[right] == right_symbol:
                symbols[left], symbols[right] = piece, _DELETED_SYMBOL
                next_idx[left] = next_idx[right]
                prev_idx[next_idx[left]] = left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return symbols

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merges.get(_pair_keys(left, right), self._no_pair)


class _IntLookupTable:
    """An integer-to-integer mapping with vectorized lookups."""

    def __init__(self, entries: dict[int, int]):
        self.entries = entries
        self._keys = pd.Index(np.fromiter(entries, np.int64))
        self._values = np.fromiter(entries.values(), np.int32)

    def get(self, keys: np.ndarray, default: int) -> np.ndarray:
        indices = self._keys.get_indexer(keys.astype(np.int64, copy=False))
        return np.where(indices < 0, default, self._values[indices])


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _is_utf8(texts: pa.BinaryArray) -> bool:
    try:
        texts.cast(pa.string())
    except pa.ArrowInvalid:
        return False
    return True
