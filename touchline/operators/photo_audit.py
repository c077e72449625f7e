"""Audit the files in the photo folder. A card only finds a photo under its player's exact file name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_replace, when

from touchline.functions.expressions import first_matching_label, record
from touchline.functions.names import file_key, folded, photo_filename
from touchline.operators.frames import materialize
from touchline.operators.joins import lookup_join
from touchline.operators.ranking import last_per_key


def _normalize_file_name(file_name: str) -> Column:
    """Normalize a file name by folding case and stripping accents and the extension."""
    return file_key(folded(regexp_replace(file_name, r"\.[^.]*\z", "")))


def audit_files(photo_files_df: DataFrame, players_df: DataFrame) -> DataFrame:
    """Return the latest listing per ``file_name``, with ``size_bytes``, a ``status`` and its player's ``expected_name``.

    - ``empty``: the file has zero bytes, regardless of its name.
    - ``in_use``: the name exactly matches a player's photo file name.
    - ``misnamed``: ignoring accents, case and extension, it matches a player whose photo is missing or empty.
    - ``spare``: it matches in the same way, but every matching player already has a photo.
    - ``unclaimed``: it matches no player.

    If several players match, those without a photo take priority, and ties are broken by lowest name.
    """
    file_name = col("file_name")
    files_df = last_per_key(
        photo_files_df.filter(file_name.isNotNull()),
        ["file_name"],
        "modified_at",
        "size_bytes",
    )
    files_df = files_df.withColumn("is_empty", col("size_bytes").eqNullSafe(0))
    expected_df = players_df.select(
        photo_filename("player_name").alias("file_name"), lit(True).alias("is_wanted")
    ).dropna()
    names_df = materialize(
        files_df.join(expected_df.distinct(), "file_name", "full").withColumn(
            "key", _normalize_file_name("file_name")
        )
    )

    owner_priority = record(has_photo=col("is_empty").eqNullSafe(False), name=file_name)
    owners_df = (
        names_df.filter("is_wanted")
        .groupBy("key")
        .agg(F.min(owner_priority).alias("owner"))
    )
    is_expected = col("is_wanted")
    has_photo = col("owner.has_photo")
    status_conditions = {
        "empty": col("is_empty"),
        "in_use": is_expected,
        "misnamed": ~has_photo,
        "spare": has_photo,
    }
    return lookup_join(
        names_df.filter("is_empty IS NOT NULL"), owners_df, "key", spread_by="file_name"
    ).select(
        file_name,
        "size_bytes",
        first_matching_label(status_conditions, otherwise="unclaimed").alias("status"),
        when(is_expected, file_name)
        .otherwise(col("owner.name"))
        .alias("expected_name"),
    )
