"""Training corpus pipeline: toxicity filtering, deduplication, benchmark decontamination, PII masking and tokenisation.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the store with the documents, labels and benchmark. All
stages but the last preserve their input columns. Null text is treated as empty and remains null, long texts are never
truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, when

from touchline.llm.batches import set_default_arrow_batch_size
from touchline.llm.decontamination import find_contamination
from touchline.llm.near_dedup import drop_near_duplicates
from touchline.llm.piece_model import PieceModel
from touchline.llm.pieces import encode_pieces
from touchline.llm.pii import mask_personal_data
from touchline.llm.queries import toxicity_model
from touchline.llm.toxicity import score_toxicity
from touchline.operators.frames import repartition_across_cores
from touchline.sources.store import Store


def _with_row_struct(docs: DataFrame) -> DataFrame:
    """Select the operator inputs, plus all original columns in a ``row`` struct so outputs cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxic content anywhere in their text, using a classifier trained on the store's labels.

    Null and empty texts are kept, duplicate rows are kept or dropped together, and empty input produces empty output.
    """
    set_default_arrow_batch_size(spark)
    return (
        score_toxicity(_with_row_struct(docs), toxicity_model(spark, sf_dir))
        .filter("NOT is_toxic")
        .select("row.*")
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents on their full text, keeping the lowest id in each group of exact and near duplicates.

    Null, empty and blank texts form one group, duplicate rows are kept once, and empty input produces empty output.
    """
    set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the store's benchmark anywhere in their text.

    Null and empty texts are kept, duplicate rows are kept or dropped together, and empty input produces empty output.
    """
    set_default_arrow_batch_size(spark)
    flagged_df = find_contamination(
        _with_row_struct(docs), Store(spark, sf_dir).read("benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("row.*")


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with the name of its type, and recompute ``n_chars``, if present, for the masked texts.

    All rows are kept, including duplicates and long texts. Null texts, empty texts and empty input are unchanged.
    """
    masked_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        masked_row = masked_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    row = when(size("personal_data") > 0, masked_row).otherwise(col("row"))
    return (
        mask_personal_data(_with_row_struct(docs))
        .select(row.alias("row"))
        .select("row.*")
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``is_lossless`` (whether decoding the ids reproduces the full text).

    Only existing columns with those three names are overwritten. All rows are kept, including duplicates. Null or empty
    text has no tokens, and empty input produces empty output.
    """
    set_default_arrow_batch_size(spark)
    input_df = _with_row_struct(docs.drop("token_ids", "n_tokens", "is_lossless"))
    is_lossless = (col("decoded") == coalesce("text", lit(""))).alias("is_lossless")
    encoded_df = encode_pieces(input_df, PieceModel.read(spark), round_trip=True)
    return encoded_df.select("row.*", "token_ids", "n_tokens", is_lossless)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_copies),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_people),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages in order on the store's documents, with each stage reading the previous stage's Parquet output.

    Output tables are named after their stage and written to ``out_dir``, or by default the cluster's shared directory.
    """
    source_store = Store(spark, sf_dir)
    output_store = Store.for_output(spark, out_dir)
    docs = source_store.read("documents")
    docs = (
        repartition_across_cores(docs, "doc_id")
        if source_store.leaves_cores_idle("documents")
        else docs
    )
    for name, stage in STAGES:
        docs = output_store.replace(name, stage(spark, docs, sf_dir))
    return docs
