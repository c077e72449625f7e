"""Collocation mining: find phrases whose parts co-occur far more often than expected by chance.

Only the highest-order n-grams are counted: each word plus the following words from ``lead``, padded at the end. Every
occurrence of a shorter phrase is the prefix of exactly one such n-gram, so a single ROLLUP over the word columns gives
the counts of all lower-order n-grams, the unigram counts and the total word count per language.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    make_valid_utf8,
    posexplode,
    sequence,
    size,
    split,
    struct,
    when,
)

from touchline.errors import ConfigurationError
from touchline.functions.expressions import record
from touchline.llm.batches import sanitize_text
from touchline.llm.phrase_sieve import BLANKS, fit_ngram_filter
from touchline.operators.frames import materialize, materialize_with_size
from touchline.operators.joins import lookup_join
from touchline.operators.ranking import leaders

UNKNOWN_LANGUAGE = "und"
# The empty string is never a word, and can be distinguished from the nulls that ROLLUP produces.
_PAD = ""


@dataclass(frozen=True)
class CollocationConfig:
    """Thresholds for candidate phrases, and the maximum number of results per language (None for no limit).

    A candidate is dropped as a fragment if a longer one containing it has at least ``fragment_percent`` of its count.
    """

    max_words: int = 5
    min_count: int = 100
    fragment_percent: int = 100
    per_language: int | None = 2000

    def __post_init__(self):
        if self.max_words < 2 or self.min_count < 1:
            raise ConfigurationError(
                "A collocation has two words or more, and occurs at least once."
            )


def _count_windows(segments: DataFrame, word_cols: list[str]) -> DataFrame:
    """Count ``occurrences`` per padded n-gram. Identical segments are merged first; ``lead`` reuses that shuffle."""
    group_cols = "lang", "stretch", "windows"
    segment_counts = segments.groupBy(*group_cols).agg(
        F.sum("occurrences").alias("occurrences")
    )
    words = segment_counts.select(
        "*", posexplode(split("stretch", f"[{BLANKS}]+")).alias("place", "word")
    )
    window_spec = Window.partitionBy(*group_cols).orderBy("place")
    lead_cols = {
        column: lead("word", offset, _PAD).over(window_spec)
        for offset, column in enumerate(word_cols)
        if offset
    }
    ngrams = words.withColumns({word_cols[0]: col("word"), **lead_cols}).filter(
        "place < windows"
    )
    return ngrams.groupBy("lang", *word_cols).agg(
        F.sum("occurrences").alias("occurrences")
    )


def phrase_counts(
    docs: DataFrame,
    max_words: int = 5,
    min_count: int = 100,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Count exact ``occurrences`` per ``lang`` of each ``phrase`` of up to ``max_words`` that reaches ``min_count``.

    The empty phrase holds the total word count of its language. A to Z are lower-cased, and phrases never cross a line
    break or any of ``.,;:!?``. Occurrences may overlap.
    """
    language = coalesce(
        make_valid_utf8(col(lang_col).cast("STRING")), lit(UNKNOWN_LANGUAGE)
    )
    texts = docs.select(language.alias("lang"), sanitize_text(text_col).alias("text"))
    word_cols = [f"word_{position}" for position in range(max_words)]
    ngram_counts = _count_windows(
        fit_ngram_filter(texts, min_count).stretches(texts, max_words), word_cols
    )
    prefix_counts = ngram_counts.rollup("lang", *word_cols).agg(
        F.sum("occurrences").alias("occurrences")
    )
    is_padded = coalesce(*reversed(word_cols)).eqNullSafe(_PAD)
    frequent = prefix_counts.filter(
        (col("occurrences") >= min_count) & isnotnull("lang") & ~is_padded
    )
    return frequent.select(
        "lang", concat_ws(" ", *word_cols).alias("phrase"), "occurrences"
    )


def _part(first: Column | int, words: Column | int) -> Column:
    """Build the join key for the subphrase of length ``words`` starting at the 1-based position ``first``."""
    return record(
        lang=col("lang"), phrase=array_join(F.slice("words", first, words), " ")
    )


def _score_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each candidate with the counts and score of its lowest-scoring split."""
    counts = materialize_with_size(
        counts.select(struct("lang", "phrase").alias("part"), "occurrences")
    )
    cut = col("cut")
    splits = candidates.withColumn("cut", explode(sequence(lit(1), size("words") - 1)))
    lookup_keys = {
        "l": _part(1, cut),
        "r": _part(cut + 1, size("words") - cut),
        "n": _part(1, 0),
    }
    exploded_keys = inline(
        array(*(record(side=lit(side), part=key) for side, key in lookup_keys.items()))
    )
    joined = lookup_join(
        splits.select("lang", "phrase", "a", "cut", exploded_keys),
        counts,
        "part",
        "phrase",
        "inner",
    )
    splits = joined.groupBy("lang", "phrase", "a", "cut").agg(
        *(
            F.max(when(col("side") == side, col("occurrences"))).alias(side)
            for side in lookup_keys
        )
    )
    score = expr(
        "1000 * CAST(a AS DECIMAL(38)) * n DIV (CAST(l AS DECIMAL(38)) * r)"
    ).alias("score")
    weakest = splits.groupBy("lang", "phrase", "a").agg(
        F.min(struct(score, cut, *lookup_keys)).alias("weakest")
    )
    return weakest.select("lang", "phrase", "a", "weakest.*")


def _drop_fragments(candidates: DataFrame, rule: CollocationConfig) -> DataFrame:
    num_words = size("words")
    subphrase_keys = [
        when(
            (num_words > length) & (num_words >= offset + length),
            _part(offset + 1, length),
        )
        for length in range(2, rule.max_words + 1)
        for offset in range(rule.max_words - length + 1)
    ]
    subphrases = candidates.select("a", inline(array_compact(array(*subphrase_keys))))
    max_counts = subphrases.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    is_fragment = 100 * col("longer") >= rule.fragment_percent * col("a")
    return (
        candidates.join(max_counts, ["lang", "phrase"], "left")
        .filter(isnull("longer") | ~is_fragment)
        .drop("longer")
    )


def find_collocations(
    docs: DataFrame,
    rule: CollocationConfig = CollocationConfig(),
    *,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Return the top phrases per ``lang``: ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``, ``cut``.

    A phrase occurs ``a`` times among ``n`` words. When split after its first ``cut`` words, its parts occur ``l`` and
    ``r`` times, and the score is ``1000 * a * n // (l * r)``, where 1000 means independence. The lowest-scoring split
    is used, with ties going to the earliest. Phrases are ranked by score, then ``a``, then byte order.

    Texts are not truncated and duplicate rows are all counted. Null text is treated as empty and a null language as
    ``und``. The result is empty if the input is empty or has no frequent phrases. Other columns are not read.
    """
    counts = materialize(
        phrase_counts(
            docs, rule.max_words, rule.min_count, text_col=text_col, lang_col=lang_col
        )
    )
    candidates = counts.selectExpr(
        "lang", "phrase", "occurrences AS a", "split(phrase, ' ') AS words"
    )
    candidates = _drop_fragments(candidates.filter(size("words") > 1), rule)
    scored = materialize(_score_weakest_splits(candidates, counts))
    order_by = [desc("score"), desc("a"), "phrase"]
    ranked = leaders(
        scored,
        ["lang"],
        order_by,
        2**63 - 1 if rule.per_language is None else rule.per_language,
        "rank",
    )
    return ranked.select(
        "lang", col("rank").cast("BIGINT"), "phrase", "a", "l", "r", "n", "score", "cut"
    )
