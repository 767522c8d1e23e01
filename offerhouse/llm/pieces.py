"""SentencePiece encoding and decoding for BPE models, matching the reference library's output.

BPE merges do not need to be replayed over the whole text. A sequence of pieces is the text's
encoding if and only if every adjacent pair, re-encoded on its own, yields the same two pieces. The
encoder therefore takes the longest matching piece, validates it against the previous piece, falls
back to shorter ones, and backtracks when none is valid. Failed positions are memoized, which keeps
the running time linear.

Encoding and decoding are column expressions. They need no shuffle, and only the model is broadcast.
"""

from __future__ import annotations

import re
import struct
from functools import lru_cache, partial
from itertools import groupby, islice

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce

from offerhouse.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    releasing_buffers,
)
from offerhouse.llm.frames import (
    limit_arrow_batch_size,
    cache_per_worker,
    sanitize_text,
)
from offerhouse.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    SentencePieceModel,
    parse_model,
)
from offerhouse.llm.tables import read_tokenizer_file

# SentencePiece escapes spaces as this symbol and cannot distinguish the two. Treat both as a space.
_SPACE_MARK = "▁"
_NO_MERGE = float("-inf")
_REMEMBERED_WORDS = 300_000
_REMEMBERED_WORD_CHARS = 32
_REMEMBERED_PAIRS = 150_000


class SentencePieceTokenizer:
    """Encodes and decodes Spark columns using a SentencePiece model file."""

    def __init__(self, spark: SparkSession, model_path: str):
        limit_arrow_batch_size(spark)
        fields = vars(parse_model(read_tokenizer_file(spark, model_path)))
        self._coders = cache_per_worker(spark, _coders, fields)

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids, without truncation or BOS/EOS tokens.

        Null or empty text yields an empty array. Rows are encoded independently, so duplicate rows
        get identical ids and other columns have no effect.
        """
        get_coders = self._coders

        @arrow_udf("array<int>")
        def encode_pieces(texts: pa.Array) -> pa.Array:
            return get_coders()[0].encode_all(texts)

        return encode_pieces(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text.

        Null arrays, null ids and control ids produce no text. Out-of-vocabulary ids decode as the
        unknown piece, and each byte piece outside a valid UTF-8 sequence decodes as U+FFFD.
        """
        get_coders = self._coders

        @arrow_udf("string")
        def decode_pieces(id_lists: pa.Array) -> pa.Array:
            return get_coders()[1].decode_all(id_lists)

        return decode_pieces(coalesce(ids, array().cast("array<int>")))

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of ``ids`` and ``decoded`` text."""
        get_coders = self._coders

        @arrow_udf("ids array<int>, decoded string")
        def encode_and_decode(texts: pa.Array) -> pa.Array:
            encoder, decoder = get_coders()
            ids = encoder.encode_all(texts)
            return pa.StructArray.from_arrays(
                [ids, decoder.decode_all(ids)], ["ids", "decoded"]
            )

        return encode_and_decode(sanitize_text(text))


def _coders(fields: dict) -> tuple[Encoder, Decoder]:
    model = SentencePieceModel(**fields)
    return Encoder(model), Decoder(model)


class Encoder:
    """Longest-match BPE encoder with backtracking and bounded word and pair caches."""

    def __init__(self, model: SentencePieceModel):
        self._prefix = " " if model.dummy_prefix else ""
        self._ids = {}
        self._scores = {}
        self._byte_ids = {}
        for token_id, (piece, score, piece_type) in enumerate(
            zip(model.pieces, model.scores, model.kinds)
        ):
            if piece_type == NORMAL:
                piece = piece.replace(_SPACE_MARK, " ")
                self._ids[piece], self._scores[piece] = (
                    struct.pack("i", token_id),
                    score,
                )
            elif piece_type == BYTE:
                self._byte_ids[int(piece[1:-1], 16)] = struct.pack("i", token_id)
        # The automaton scans reversed text so that it reports matches by start position.
        self._matcher = ahocorasick.Automaton()
        self._shorter = {}
        for piece in self._ids:
            self._matcher.add_word(piece[::-1], piece)
            prefixes = (piece[:size] for size in range(len(piece) - 1, 0, -1))
            self._shorter[piece] = next(
                (p for p in prefixes if p in self._ids or len(p) == 1), ""
            )
        self._matcher.make_automaton()
        # Text can be safely split between two bytes that are never adjacent within any piece.
        vocab_bytes = np.frombuffer(b"\xff".join(map(str.encode, self._ids)), np.uint8)
        self._is_cut = np.ones((256, 256), bool)
        self._is_cut[vocab_bytes[:-1], vocab_bytes[1:]] = self._is_cut[:, 0x80:0xC0] = (
            False
        )
        # Caching a method would create a reference cycle, keeping unused encoders in worker memory.
        self._compatible = lru_cache(_REMEMBERED_PAIRS)(
            partial(_is_valid_bpe_pair, self._scores)
        )
        self._known: dict[str, bytes] = {}

    @releasing_buffers
    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, encoding each distinct word in the batch once."""
        texts = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARK, " ")
        prefixes = pc.if_else(pc.equal(texts, ""), "", self._prefix)
        data, text_offsets = flatten_bytes(
            pc.binary_join_element_wise(prefixes, texts, "")
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_cut.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = (
            to_binary_array(data, word_offsets).view(pa.string()).dictionary_encode()
        )
        if len(self._known) > _REMEMBERED_WORDS:
            self._known = dict(islice(self._known.items(), _REMEMBERED_WORDS * 2 // 3))
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        get_cached = self._known.get
        encoded = pa.array(
            [get_cached(word) or self._encode(word) for word in distinct_words],
            pa.binary(),
        )
        ids, byte_offsets = flatten_bytes(encoded.take(words.indices))
        return to_list_array(
            ids.view(np.int32),
            byte_offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )

    def _encode(self, word: str) -> bytes:
        get_id = self._ids.get
        ids = b"".join(
            [get_id(piece) or self._as_bytes(piece) for piece in self.split(word)]
        )
        if len(word) <= _REMEMBERED_WORD_CHARS:
            self._known[word] = ids
        return ids

    def _as_bytes(self, character: str) -> bytes:
        return b"".join(self._byte_ids[byte] for byte in character.encode())

    def split(self, text: str) -> list[str]:
        """Split non-empty text into pieces. Each out-of-vocabulary character is its own piece.

        Positions are counted from the end of the text, with the last character at 0.
        """
        matches = list(self._matcher.iter(text[::-1]))
        get_longest_match = dict(reversed(matches)).get
        get_shorter_prefix = self._shorter.get
        failed_bitset = bytearray(len(text) // 8 + 1)
        is_valid_pair = self._compatible
        pieces, pos = [""], len(text) - 1
        piece = get_longest_match(pos) or text[0]
        while True:
            if not piece:
                failed_bitset[pos >> 3] |= 1 << (pos & 7)
                piece = pieces.pop()
                pos += len(piece)
            elif is_valid_pair(pieces[-1], piece):
                next_pos = pos - len(piece)
                if next_pos < 0:
                    return [*pieces[1:], piece]
                if not failed_bitset[next_pos >> 3] >> (next_pos & 7) & 1:
                    pieces.append(piece)
                    pos = next_pos
                    piece = get_longest_match(next_pos) or text[~next_pos]
                    continue
            piece = get_shorter_prefix(piece)


def _is_valid_bpe_pair(scores: dict[str, float], left: str, right: str) -> bool:
    """Check whether BPE merges on ``left + right``, highest score first, reproduce both pieces."""
    symbols = list(left + right)
    get_score = scores.get
    merge_scores = [get_score(a + b, _NO_MERGE) for a, b in zip(symbols, symbols[1:])]
    while merge_scores and (best_score := max(merge_scores)) > _NO_MERGE:
        pos = merge_scores.index(best_score)
        symbols[pos] += symbols.pop(pos + 1)
        del merge_scores[pos]
        if pos > 0:
            merge_scores[pos - 1] = get_score(
                symbols[pos - 1] + symbols[pos], _NO_MERGE
            )
        if pos < len(merge_scores):
            merge_scores[pos] = get_score(symbols[pos] + symbols[pos + 1], _NO_MERGE)
    return symbols == ([left, right] if left else [right])


class Decoder:
    """Concatenates the pieces' bytes and strips the dummy prefix space added during encoding."""

    def __init__(self, model: SentencePieceModel):
        surfaces, initial_surfaces = [], []
        for piece, piece_type in zip(model.pieces, model.kinds):
            if piece_type == BYTE:
                surface = bytes([int(piece[1:-1], 16)])
            else:
                special_surfaces = {UNKNOWN: model.unknown_surface, CONTROL: ""}
                surface = special_surfaces.get(
                    piece_type, piece.replace(_SPACE_MARK, " ")
                ).encode()
            surfaces.append(surface)
            is_prefixed = model.dummy_prefix and piece_type == NORMAL
            initial_surfaces.append(
                surface.removeprefix(b" ") if is_prefixed else surface
            )
        self._kinds = np.array(model.kinds, np.int8)
        self._unknown = model.kinds.index(UNKNOWN)
        # The second half holds each piece's surface form at the start of a text.
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.large_binary())

    @releasing_buffers
    def decode_all(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        if ids.null_count:
            offsets = lengths_to_offsets(ids.is_valid().to_numpy(zero_copy_only=False))[
                offsets
            ]
        ids = ids.drop_null().to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._kinds)), ids, self._unknown)
        piece_types = self._kinds[ids]
        non_control_idx = np.append(np.flatnonzero(piece_types != CONTROL), len(ids))
        first_idx = non_control_idx[np.searchsorted(non_control_idx, offsets[:-1])]
        ids[first_idx[first_idx < offsets[1:]]] += len(self._kinds)
        surfaces = self._surfaces.take(ids)
        data, byte_offsets = flatten_bytes(surfaces)
        texts = to_binary_array(data, byte_offsets[offsets])
        has_byte_after_control = (
            (piece_types[:-1] == CONTROL) & (piece_types[1:] == BYTE)
        ).any()
        if not has_byte_after_control and _is_utf8(texts):
            return texts.view(pa.string())
        spans = map(slice, offsets[:-1], offsets[1:])
        return pa.array(
            [
                _decode_with_replacement(surfaces[span], piece_types[span])
                for span in spans
            ],
            pa.string(),
        )


def _is_utf8(values: pa.Array) -> bool:
    try:
        values.cast(pa.string())
    except pa.ArrowInvalid:
        return False
    return True


def _decode_with_replacement(surfaces: pa.Array, piece_types: np.ndarray) -> str:
    """Decode each run of byte pieces separately, replacing every invalid byte with U+FFFD."""
    runs = groupby(zip(piece_types, surfaces.to_pylist()), key=lambda piece: piece[0])
    joined = (b"".join(surface for _, surface in run) for _, run in runs)
    text = "".join(run.decode(errors="surrogateescape") for run in joined)
    return re.sub(r"[\udc80-\udcff]", "�", text)
