"""Quality filters based on tokeniser fertility: how well public vocabularies trained on ordinary prose fit a text.

Low-quality text splits into short tokens, triggers byte fallback, or repeats a few tokens. Typical values vary by
language and script, so the accepted ranges (bands) are computed per language and script over the whole corpus. The
texts are read once, and only their metrics are shuffled.
"""

import base64
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    lit,
    percentile,
    size,
    xxhash64,
)

from touchline.functions.expressions import all_matching_labels, named, record
from touchline.llm.arrays import Ragged, sums
from touchline.llm.batches import apply_text_kernel, expand_struct
from touchline.llm.piece_model import BYTE, PieceModel, read_vocabulary_file
from touchline.llm.pieces import PieceCodec
from touchline.llm.segments import encode_by_segment
from touchline.llm.text_statistics import (
    block_entropy,
    detect_dominant_scripts,
    word_counts,
)
from touchline.operators.frames import broadcast_if_small, materialize
from touchline.schemas import to_ddl

DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# The pre-tokenisation regex used to build the public byte-level BPE rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The regex always splits between a visible ASCII character and a space, so no segment can contain the end marker.
_SPLIT_BOUNDARIES = np.outer(
    np.isin(np.arange(256), range(0x21, 0x7F)), np.isin(np.arange(256), list(b" \n"))
)
_SEGMENT_END = "< >"
_MEASURE_CHUNK_BYTES = 2 << 20
ENTROPY_BLOCK_TOKENS = 32

FERTILITY_METRICS = (
    "chars_per_piece",
    "chars_per_token",
    "fallback_share",
    "token_entropy",
)
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_SCHEMA = to_ddl(
    dict.fromkeys(_COUNT_COLUMNS, "BIGINT")
    | {"script": "STRING"}
    | dict.fromkeys(FERTILITY_METRICS, "DOUBLE")
)


class Vocabularies:
    """A SentencePiece model with byte fallback, and the contents of a byte-level BPE rank file."""

    def __init__(self, pieces: PieceModel, ranks: bytes):
        self._codec = PieceCodec(pieces, checked=False)
        self._ranks = ranks
        # Tabs and line breaks have no pieces of their own but are not unusual, so don't count them as byte fallback.
        self._is_fallback = (self._codec.kinds == BYTE) & ~np.isin(
            pieces.pieces, ["<0x09>", "<0x0A>", "<0x0D>"]
        )

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        model_path: str | None = None,
        ranks_path: str | None = None,
    ) -> "Vocabularies":
        """Load the model and rank files, defaulting to those in ``$TOKENIZER_DIR``."""
        return cls(
            PieceModel.read(spark, model_path),
            read_vocabulary_file(spark, ranks_path, DEFAULT_RANKS_FILE),
        )

    @cached_property
    def _byte_level(self) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self._ranks.splitlines())
        }
        special_tokens = {_SEGMENT_END: max(ranks.values()) + 1}
        return tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    def _byte_level_ids(self, segments: list[str]) -> Ragged:
        ids = self._byte_level.encode_to_numpy(
            _SEGMENT_END.join([*segments, ""]), allowed_special="all"
        )
        end_positions = np.flatnonzero(ids == self._byte_level.max_token_value)
        return Ragged(
            np.delete(ids, end_positions),
            np.append(0, end_positions - np.arange(len(end_positions))),
        )

    def measure(self, texts: pa.Array) -> dict:
        """Compute the word counts, dominant script and fertility metrics of each text."""
        token_counts = encode_by_segment(
            Ragged.of_texts(texts), _SPLIT_BOUNDARIES, self._byte_level_ids
        ).lengths
        pieces = self._codec.encode(texts)
        char_counts = np.asarray(pc.utf8_length(texts))
        fallback_counts = sums(self._is_fallback[pieces.values], pieces.offsets)
        return word_counts(texts) | {
            "script": detect_dominant_scripts(texts),
            "chars_per_piece": char_counts / np.maximum(pieces.lengths, 1),
            "chars_per_token": char_counts / np.maximum(token_counts, 1),
            "fallback_share": fallback_counts / np.maximum(pieces.lengths, 1),
            "token_entropy": block_entropy(pieces, ENTROPY_BLOCK_TOKENS),
        }


@dataclass(frozen=True)
class FertilityRules:
    """Thresholds for the word-based base rules and for each metric's deviation from its group median.

    A band extends ``spreads`` interquartile ranges on each side of the median, and at least the configured margin, so
    it stays wide enough for groups of mostly near-duplicates. A language with fewer than ``least_texts`` distinct
    texts in a script falls back to the script-level bands.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    spreads: float = 3.0
    fertility_margin: float = 0.2
    fallback_margin: float = 0.1
    entropy_margin: float = 0.05
    least_texts: int = 20

    def base_failed(self) -> Column:
        """Return a predicate for texts with too few words, or too many words in repeated runs."""
        n_words = col("n_words")
        return (n_words < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        )

    def band(self, metric: str) -> Column:
        """Build the aggregate for a group's ``low`` and ``high`` bounds. Rounding limits the percentile's state."""
        quartiles = percentile(F.round(metric, 3), [0.25, 0.5, 0.75])
        margins = {
            "fallback_share": lit(self.fallback_margin),
            "token_entropy": lit(self.entropy_margin),
        }
        margin = margins.get(metric, self.fertility_margin * quartiles[1])
        half_width = greatest(self.spreads * (quartiles[2] - quartiles[0]), margin)
        return record(low=quartiles[1] - half_width, high=quartiles[1] + half_width)


def measure_fertility(
    docs: DataFrame, vocabularies: Vocabularies, *, text_col: str = "text"
) -> DataFrame:
    """Add word counts, ``script`` and ``FERTILITY_METRICS``. Counts and metrics are zero for null or empty text."""
    return expand_struct(
        docs,
        apply_text_kernel(
            vocabularies.measure, _METRICS_SCHEMA, text_col, _MEASURE_CHUNK_BYTES
        ),
    )


def compute_fertility_bands(metrics_df: DataFrame, rules: FertilityRules) -> DataFrame:
    """Compute ``bands`` per ``script`` and ``lang``. Rows with a null language hold the script-level bands.

    Bands are computed from the deduplicated texts that pass the base rules.
    """
    texts = (
        metrics_df.filter(~rules.base_failed())
        .select("script", "lang", "digest", *FERTILITY_METRICS)
        .distinct()
    )
    texts = texts.withColumn("lang", explode(array_distinct(array("lang", lit(None)))))
    bands = record(**{metric: rules.band(metric) for metric in FERTILITY_METRICS})
    group_stats = texts.groupBy("script", "lang").agg(
        *named({"texts": count("*"), "bands": bands})
    )
    return group_stats.filter(
        isnull("lang") | (col("texts") >= rules.least_texts)
    ).drop("texts")


def apply_fertility_rules(
    docs: DataFrame,
    vocabularies: Vocabularies,
    rules: FertilityRules = FertilityRules(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str | None = "lang",
) -> DataFrame:
    """Return the id, word counts, ``base_failed``, ``kept``, script, metrics and ``out_of_band`` for each input row.

    A text is kept if it passes the base rules and every metric is within its band (bounds inclusive). Texts are not
    truncated. Null or empty texts have no words and therefore fail, and a null language uses the script-level bands.
    Null and duplicate ids are preserved, empty input gives empty output, and other columns are not read.
    """
    lang = (col(lang_col) if lang_col else lit(None)).cast("STRING")
    input_df = docs.select(
        *named({"id": col(id_col), "lang": lang, "text": col(text_col)})
    )
    metrics_df = materialize(
        measure_fertility(
            input_df.withColumn("digest", xxhash64("text")), vocabularies
        ).drop("text")
    )
    bands = broadcast_if_small(compute_fertility_bands(metrics_df, rules))
    script_bands = broadcast_if_small(
        bands.filter("lang IS NULL").select(
            "script", col("bands").alias("script_bands")
        )
    )
    joined_df = metrics_df.join(bands, ["script", "lang"], "left").join(
        script_bands, "script", "left"
    )
    bounds = coalesce("bands", "script_bands")
    out_of_band = all_matching_labels(
        {
            name: ~col(name).between(bounds[name]["low"], bounds[name]["high"])
            for name in FERTILITY_METRICS
        }
    )
    flag_cols = {
        "base_failed": rules.base_failed(),
        "kept": ~rules.base_failed() & (size(out_of_band) == 0),
    }
    return joined_df.select(
        col("id").alias(id_col),
        *_COUNT_COLUMNS,
        *named(flag_cols),
        "script",
        *FERTILITY_METRICS,
        out_of_band.alias("out_of_band"),
    )
