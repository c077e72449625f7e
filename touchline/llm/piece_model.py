"""SentencePiece model parsing and vocabulary file loading."""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

from touchline.errors import ConfigurationError

DEFAULT_MODEL = "piece_bpe_32k.model"
# The meta symbol SentencePiece uses to escape spaces.
SPACE_MARK = "▁"

# Field numbers and enum values from the public SentencePiece protobuf schema.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_REMOVE_SPACES = 4
_ESCAPE_SPACES = 5
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_BPE = 2


def read_vocabulary_file(
    spark: SparkSession, path: str | None, default_name: str
) -> bytes:
    """Read a file from a local path or Spark-readable URI, defaulting to ``$TOKENIZER_DIR/default_name``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ConfigurationError(
                f"Give the path of {default_name}, or set TOKENIZER_DIR to its folder."
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], default_name)
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as file:
        return file.read()


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    end = offset
    while message[end] & 0x80:
        end += 1
    return (
        sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[offset : end + 1])),
        end + 1,
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary with byte fallback. ``pieces`` is indexed by token ID and stores spaces unescaped."""

    content: bytes
    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    adds_space: bool
    unknown_text: bytes

    @classmethod
    def read(cls, spark: SparkSession, path: str | None = None) -> "PieceModel":
        """Load a model from ``path``, defaulting to ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``."""
        return cls.parse(read_vocabulary_file(spark, path, DEFAULT_MODEL))

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a serialized model, rejecting features beyond plain BPE because they would produce wrong token IDs."""
        fields = list(_iter_protobuf_fields(content))
        entries = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECES
        ]
        trainer, normalizer, denormalizer = (
            dict(
                _iter_protobuf_fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        kinds = [entry.get(_PIECE_KIND, NORMAL) for entry in entries]
        errors = {
            "is not of the merge type": trainer.get(_MODEL_TYPE) != _BPE,
            "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "rewrites characters": normalizer.get(_CHARACTER_MAP)
            or denormalizer.get(_CHARACTER_MAP),
            "drops or moves spaces": normalizer.get(_REMOVE_SPACES, 1)
            or trainer.get(_SPACE_AS_SUFFIX),
            "does not mark spaces": not normalizer.get(_ESCAPE_SPACES, 1),
            "has user-defined or unused pieces": set(kinds)
            - {NORMAL, UNKNOWN, CONTROL, BYTE},
        }
        if any(errors.values()):
            raise ConfigurationError(
                f"The model {' and '.join(error for error, failed in errors.items() if failed)}."
            )
        return cls(
            content=content,
            pieces=[
                entry[_PIECE_TEXT].decode().replace(SPACE_MARK, " ")
                for entry in entries
            ],
            scores=[
                struct.unpack("<f", entry.get(_PIECE_SCORE, bytes(4)))[0]
                for entry in entries
            ],
            kinds=kinds,
            adds_space=bool(normalizer.get(_DUMMY_PREFIX, 1)),
            unknown_text=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
        )

    def without_added_space(self) -> bytes:
        """Return the serialized model with ``add_dummy_prefix`` off. Later protobuf fields override earlier ones."""
        return self.content + bytes([_NORMALIZER << 3 | 2, 2, _DUMMY_PREFIX << 3, 0])
