"""Queries that run each corpus operator on the full tables of a store, replacing large outputs with hashes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    array_union,
    col,
    concat_ws,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    when,
)

from touchline.llm.batches import set_default_arrow_batch_size
from touchline.llm.collocations import find_collocations
from touchline.llm.decontamination import find_contamination
from touchline.llm.fertility import Vocabularies, apply_fertility_rules
from touchline.llm.hard_negatives import mine_hard_negatives
from touchline.llm.licenses import find_licenses, distinct_labels
from touchline.llm.line_quality import score_quality, train_quality
from touchline.llm.main_text import extract_main_text
from touchline.llm.near_dedup import cluster_near_duplicates
from touchline.llm.piece_model import PieceModel
from touchline.llm.pieces import encode_pieces
from touchline.llm.pii import find_personal_data
from touchline.llm.substring_dedup import remove_repeated_words
from touchline.llm.suffix_dedup import remove_repeated_bytes
from touchline.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from touchline.llm.training import in_fold
from touchline.operators.frames import repartition_across_cores
from touchline.sources.store import Store

# (number of folds, held-out fold). The held-out labels are excluded from training so accuracy can be measured.
TOXICITY_HOLD_OUT = 3, 1
QUALITY_HOLD_OUT = 4, 2
COUNTED_KINDS = ("email", "ip", "card", "phone")
# Every ANCHOR_EVERY-th vector is an anchor. Every RELABEL_EVERY-th has its label incremented, modulo LABELS.
ANCHOR_EVERY, RELABEL_EVERY, LABELS = 100, 7, 10


def _table(
    spark: SparkSession, data_dir: str, table: str = "documents", key: str = "doc_id"
) -> DataFrame:
    """Read a text table, repartitioning it if it has too few files to use all cores."""
    store = Store(spark, data_dir)
    return (
        repartition_across_cores(store.read(table), key)
        if store.leaves_cores_idle(table)
        else store.read(table)
    )


def _texts(
    spark: SparkSession, data_dir: str, table: str = "documents", key: str = "doc_id"
) -> DataFrame:
    """Read a table for a query that processes each text independently and does not benefit from large Arrow batches."""
    set_default_arrow_batch_size(spark)
    return _table(spark, data_dir, table, key)


def _load_training_tables(
    spark: SparkSession, data_dir: str, hold_out: tuple[int, int]
) -> tuple[DataFrame, DataFrame]:
    store = Store(spark, data_dir)
    return store.read("documents"), store.read("labels").filter(
        ~in_fold("doc_id", *hold_out)
    )


def _select_predictions(
    df: DataFrame, hold_out: tuple[int, int], score_col: str, pred_col: str
) -> DataFrame:
    held_out = in_fold("doc_id", *hold_out).alias("held_out")
    return df.select(
        "doc_id",
        held_out,
        col(score_col).alias("score"),
        col(pred_col).cast("INT").alias("predicted"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the store's labels, excluding the held-out fold."""
    return train_toxicity(*_load_training_tables(spark, data_dir, TOXICITY_HOLD_OUT))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of its token ids and decoded text."""
    return encode_pieces(
        _texts(spark, data_dir), PieceModel.read(spark), round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("token_ids").cast("ARRAY<STRING>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(_texts(spark, data_dir, "pages", "page_id")).select(
        "page_id", "url", "text", "n_chars"
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word sequences seen in earlier documents, returning word counts and a hash of the remaining words."""
    normalised_text = trim(regexp_replace("kept_text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return remove_repeated_words(_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(_texts(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count and matches as ``item_id:start:end:edits``."""
    contamination_df = find_contamination(
        _texts(spark, data_dir), Store(spark, data_dir).read("benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "contaminated",
        size(array_distinct("matches.item_id")).cast("BIGINT").alias("n_items"),
        _format_structs(col("matches"), "item_id", "start", "end", "edits").alias(
            "matches"
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out of training."""
    scored_df = score_toxicity(_texts(spark, data_dir), toxicity_model(spark, data_dir))
    return _select_predictions(scored_df, TOXICITY_HOLD_OUT, "toxicity", "is_toxic")


def fertility_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts and tokeniser fertility, and whether it passes the quality rules."""
    results_df = apply_fertility_rules(
        _texts(spark, data_dir), Vocabularies.read(spark)
    )
    return results_df.withColumn("out_of_band", array_join("out_of_band", ","))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and span hash for the four most common PII types, plus the spans of all types."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("personal_data", lambda span: span["kind"].isin(*kinds))

    return find_personal_data(_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("BIGINT").alias(f"n_{kind}")
            for kind in COUNTED_KINDS
        ),
        sha2(
            _format_structs(filter_spans(*COUNTED_KINDS), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_structs(col("personal_data"), "kind", "start", "end").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fraction of high-quality lines and whether its label was held out of training."""
    model = train_quality(*_load_training_tables(spark, data_dir, QUALITY_HOLD_OUT))
    return _select_predictions(
        score_quality(_texts(spark, data_dir), model),
        QUALITY_HOLD_OUT,
        "quality",
        "is_good",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings, returning each document's counts and a hash of what remains."""
    return remove_repeated_bytes(_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("BIGINT").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the three base license phrases in each document, and return all its license labels and its score."""
    base_matches = F.filter("license_matches", lambda match: match["form"] == "phrase")
    return find_licenses(_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("BIGINT").alias("n_base"),
        array_min(base_matches["first_word"]).cast("BIGINT").alias("first_word"),
        array_max(base_matches["first_word"]).cast("BIGINT").alias("last_word"),
        array_join(distinct_labels(base_matches), ",").alias("base_labels"),
        array_join(
            array_sort(array_union("licenses", base_matches["label"])), ","
        ).alias("labels"),
        col("license_score").alias("score"),
        col("license_terms").alias("terms"),
        _format_structs(col("license_matches"), "label", "form", "start", "end").alias(
            "matches"
        ),
    )


def strongest_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 highest-scoring collocations of two to five words for each language."""
    return find_collocations(_table(spark, data_dir))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine five hard negatives for each of the top five positives of every 100th embedding, using noisy labels."""
    vec_id = col("vec_id")
    label = col("label").cast("BIGINT")
    noisy_label = when(vec_id % RELABEL_EVERY == 0, (label + 1) % LABELS).otherwise(
        label
    )
    embeddings_df = (
        Store(spark, data_dir).read("embeddings").withColumn("label", noisy_label)
    )
    return mine_hard_negatives(embeddings_df, is_anchor=vec_id % ANCHOR_EVERY == 0)


def _format_structs(structs: Column, *fields: str) -> Column:
    return array_join(
        transform(
            structs, lambda struct: concat_ws(":", *(struct[name] for name in fields))
        ),
        ",",
    )
