"""SentencePiece encoding and decoding for BPE vocabularies.

Each text starts as a sequence of characters. Adjacent pairs that form a vocabulary piece are prioritized by score, and
the best pair is merged until none remain. Texts are first split between characters that are never adjacent in any
piece, so merging runs once per distinct segment in an Arrow batch, and every segment is verified against the
``sentencepiece`` library. No shuffle is required.
"""

import re
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, arrow_udf
from sentencepiece import SentencePieceProcessor

from touchline.llm.arrays import Ragged, lengths_to_offsets
from touchline.llm.batches import apply_text_kernel, expand_struct
from touchline.llm.merge_agenda import MergeRules, merge_symbols
from touchline.llm.piece_model import BYTE, CONTROL, NORMAL, SPACE_MARK, PieceModel
from touchline.llm.segments import encode_by_segment

# Larger batches benefit more from segment deduplication.
ENCODE_BATCH_BYTES = 3 << 20
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class PieceCodec:
    """Encodes and decodes Arrow batches. Lookup tables are built lazily in the task that first needs them.

    A symbol is a token ID or, for an out-of-vocabulary character, its code point plus the vocabulary size.
    """

    def __init__(self, model: PieceModel, *, checked: bool = True):
        self._model, self._checked = model, checked
        self.kinds = np.array(model.kinds, np.int8)

    @cached_property
    def _ids(self) -> dict[str, int]:
        return {
            self._model.pieces[token_id]: token_id
            for token_id in np.flatnonzero(self.kinds == NORMAL).tolist()
        }

    @cached_property
    def _byte_ids(self) -> dict[int, int]:
        return {
            self._surface(token_id)[0]: token_id
            for token_id in np.flatnonzero(self.kinds == BYTE).tolist()
        }

    @cached_property
    def _rules(self) -> MergeRules:
        rules = {}
        for piece, token_id in self._ids.items():
            pairs = (
                (self._symbol(piece[:i]), self._symbol(piece[i:]))
                for i in range(1, len(piece))
            )
            rules |= {
                pair: (token_id, self._model.scores[token_id])
                for pair in pairs
                if None not in pair
            }
        return MergeRules(rules)

    @cached_property
    def _cuts(self) -> np.ndarray:
        # 0xFF is a safe separator because it never occurs in UTF-8. Never split before a continuation byte (0x80-0xBF).
        vocab_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in self._ids), np.uint8
        )
        can_split = np.ones((256, 256), bool)
        can_split[vocab_bytes[:-1], vocab_bytes[1:]] = can_split[:, 0x80:0xC0] = False
        return can_split

    @cached_property
    def _surfaces(self) -> pa.Array:
        return pa.array(map(self._surface, range(len(self.kinds))), pa.binary())

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model.without_added_space())

    def _symbol(self, text: str) -> int | None:
        return self._ids.get(
            text, len(self.kinds) + ord(text) if len(text) == 1 else None
        )

    def _surface(self, token_id: int) -> bytes:
        piece = self._model.pieces[token_id]
        kind = self._model.kinds[token_id]
        if kind == BYTE:
            return bytes.fromhex(piece[3:5])
        return (
            piece.encode()
            if kind == NORMAL
            else b"" if kind == CONTROL else self._model.unknown_text
        )

    def _ids_of_symbol(self, symbol: int) -> list[int]:
        code_point = symbol - len(self.kinds)
        return (
            [symbol]
            if code_point < 0
            else [self._byte_ids[byte] for byte in chr(code_point).encode()]
        )

    def _encode_segments(self, segments: list[str]) -> Ragged:
        indices, code_points = pd.factorize(
            np.frombuffer("".join(segments).encode("utf-32-le"), np.uint32)
        )
        char_symbols = np.array(
            [self._symbol(chr(code_point)) for code_point in code_points], np.int64
        )[indices]
        merged = merge_symbols(
            Ragged(
                char_symbols,
                lengths_to_offsets(np.fromiter(map(len, segments), np.int64)),
            ),
            self._rules,
        )
        indices, symbols = pd.factorize(merged.values)
        ids = (
            Ragged.of_lists(list(map(self._ids_of_symbol, symbols.tolist())))
            .take(indices)
            .joined(merged.offsets)
        )
        if self._checked:
            expected = self._library.encode(segments, num_threads=1)
            if ids.to_lists() != pa.array(expected, pa.list_(pa.int32())):
                raise RuntimeError(
                    "The merged pieces differ from those of the sentencepiece library."
                )
        return ids

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as token IDs, without BOS or EOS tokens."""
        data = Ragged.of_texts(pc.replace_substring(texts, SPACE_MARK, " "))
        if self._model.adds_space:
            non_empty = data.lengths > 0
            data = Ragged(
                np.insert(data.values, data.offsets[:-1][non_empty], 0x20),
                lengths_to_offsets(data.lengths + non_empty),
            )
        return encode_by_segment(data, self._cuts, self._encode_segments)

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each list of token IDs to text. Byte tokens that do not form valid UTF-8 each become U+FFFD."""
        if len(ids.values) and not 0 <= ids.values.min() <= ids.values.max() < len(
            self.kinds
        ):
            raise ValueError("A token id is outside the vocabulary.")
        kinds = self.kinds[ids.values]
        surfaces = Ragged.of_texts(self._surfaces.take(ids.values))
        # Control tokens produce no text, but a multi-byte character cannot span one.
        chunk_offsets = np.union1d(ids.offsets, np.flatnonzero(kinds == CONTROL))
        chunks = [
            _decode_utf8(chunk)
            for chunk in surfaces.joined(chunk_offsets).to_binary().to_pylist()
        ]
        row_offsets = chunk_offsets.searchsorted(ids.offsets).tolist()
        non_control_indices = np.flatnonzero(kinds != CONTROL)
        first_kinds = np.append(kinds[non_control_indices], CONTROL)[
            non_control_indices.searchsorted(ids.offsets[:-1])
        ]
        dummy_prefixes = np.where(
            (first_kinds == NORMAL) & self._model.adds_space, " ", ""
        ).tolist()
        texts = (
            "".join(chunks[start:end])
            for start, end in zip(row_offsets, row_offsets[1:])
        )
        return pa.array(map(str.removeprefix, texts, dummy_prefixes), pa.string())


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub(
            "\ufffd", data.decode(errors="surrogateescape")
        )


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    *,
    text_col: str = "text",
    round_trip: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns, plus the ``decoded`` text if ``round_trip`` is set.

    Texts are never truncated. Null or empty text yields no tokens and decodes to an empty string. All rows are kept,
    including duplicates. Other columns pass through, and any that share a name with an output column are overwritten.
    Score ties are broken by merging the leftmost pair first. The job fails if the token IDs differ from those of the
    ``sentencepiece`` library. Empty input returns an empty DataFrame.
    """
    codec = PieceCodec(model)

    def encode(texts: pa.Array) -> dict:
        ids = codec.encode(texts)
        return {
            "token_ids": ids.to_lists(),
            "n_tokens": ids.lengths,
            "decoded": round_trip and codec.decode(ids),
        }

    schema = "token_ids ARRAY<INT>, n_tokens BIGINT" + (
        ", decoded STRING" if round_trip else ""
    )
    return expand_struct(
        docs, apply_text_kernel(encode, schema, text_col, ENCODE_BATCH_BYTES)
    )


def decode_pieces(token_ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token IDs to text.

    A null array yields an empty string, null IDs are skipped, and out-of-range IDs fail the job.
    """
    codec = PieceCodec(model)

    def decode(id_lists: pa.Array) -> pa.Array:
        return codec.decode(Ragged.of_lists(id_lists))

    return arrow_udf(decode, "STRING")(array_compact(token_ids))


def find_library_mismatches(
    docs: DataFrame, model: PieceModel, *, text_col: str = "text"
) -> DataFrame:
    """Return rows whose full text ``sentencepiece`` encodes or decodes differently. Run to validate new vocabularies."""
    codec = PieceCodec(model, checked=False)

    def compare(texts: pa.Array) -> dict:
        processor = SentencePieceProcessor(model_proto=model.content)
        ids = codec.encode(texts)
        results = zip(ids.to_lists().to_pylist(), codec.decode(ids).to_pylist())
        references = (
            (ref_ids, processor.decode(ref_ids))
            for ref_ids in processor.encode(texts.to_pylist(), num_threads=1)
        )
        return {
            "differs": [
                actual != expected
                for actual, expected in zip(results, references, strict=True)
            ]
        }

    return docs.where(
        apply_text_kernel(compare, "differs BOOLEAN", text_col, ENCODE_BATCH_BYTES)[
            "differs"
        ]
    )
