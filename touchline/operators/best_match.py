"""Fuzzy match each player to a provider row, scoring normalized text as 0.7 * name ratio + 0.3 * partial club ratio.

The search runs on deduplicated *probes* (``name``, ``club``) and *candidates* (``match``, ``match_club``, identified by
their lowest ``row_id``). The approximate search is an equi-join on blocking keys derived from each row's name and club.
The pair count grows with both inputs, so pairs are never shuffled: each task keeps only its best match per probe.

The exact search tries to improve that score using an index of clubs and letter counts (``letter_index``). For small
probe sets, a similarity join first finds all similar names, and only probes whose best match could still be a less
similar name continue. Each task holds a block of probes in memory and scans its index partition once, in tiles of
bounded size. Few names are compared at this stage, but computing the bounds takes O(probes * provider rows) time.
"""

from collections.abc import Callable
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    isnull,
    left,
    lit,
    max_by,
    min_by,
    nullif,
    pmod,
    right,
    size,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from touchline.functions.best_pairs import LEADER_SCHEMA, leading_pairs
from touchline.functions.expressions import first_matching_label, record, sum_or_zero
from touchline.functions.letter_index import (
    CLUB_WEIGHT,
    EFFORT,
    NAME_WEIGHT,
    SCORE_DECIMALS,
    WINNER_SCHEMA,
    swept_winners,
)
from touchline.functions.names import folded, split_on_non_letters
from touchline.operators.frames import (
    materialize,
    materialize_all,
    materialize_with_metrics,
    materialize_with_size,
    union_all,
)
from touchline.operators.joins import (
    explode_salts,
    lookup_join,
    hash_salt,
    bloom_filter_by_keys,
    salted_join,
)
from touchline.operators.name_join import generate_candidate_name_pairs
from touchline.reporting import report
from touchline.session import run_concurrently

# Minimum score per band. A recoverable match is treated as the same person; an uncertain one needs review.
BANDS = {"recoverable": 90, "uncertain": 75, "absent": 0}
# Minimum name ratio for the similarity join.
NEAR_NAME = 85
# Above this many probes, their name segments are too many to broadcast and the join would shuffle each candidate ~20 times.
FEW_PROBES = 4096

TILE_PROBES = 8192
TILE_CANDIDATES = 1 << 17
# Probe tiles held in memory per task (about 30 MB). The index is shuffled once per block.
TILES_PER_BLOCK = 64
# Probes are replicated to every index partition, so the partition count scales with cores rather than candidates.
PARTS_PER_CORE = 4
# Minimum partition size, as a fraction of a tile, that justifies a separate core.
_LEAST_PART = 1 / 8

PROBE = ("name", "club")
SPELLING = ("match", "match_club")
_CANDIDATE = (*SPELLING, "row_id")

# Takes probes and candidates and returns each probe's best ``match_score``, with the lowest (``row_id``) and
# highest (``last_tie``) row IDs tied at that score.
Search = Callable[[DataFrame, DataFrame], DataFrame]


def _best_per_probe(pairs: DataFrame) -> DataFrame:
    """Return each probe's best match. Scores are rounded first so that equal ones tie; ties go to the lowest ``row_id``."""
    per_probe = pairs.withColumn(
        "rounded", F.round("match_score", SCORE_DECIMALS)
    ).groupBy(*PROBE)
    best_row_id = min_by("row_id", struct(-col("rounded"), "row_id"))
    last_tie = max_by("last_tie", struct("rounded", "last_tie"))
    return per_probe.agg(
        best_row_id.alias("row_id"),
        last_tie.alias("last_tie"),
        F.max("rounded").alias("match_score"),
    )


def _scored(pairs: DataFrame) -> DataFrame:
    """Score the pairs and keep each probe's best scores within each task, without shuffling the pairs."""
    return pairs.mapInArrow(leading_pairs, LEADER_SCHEMA)


def _with_blocking_keys(rows: DataFrame, name: str, club: str) -> DataFrame:
    """Explode each row into one row per blocking key. A single word is not selective enough, so keys have two parts.

    A key combines a word's prefix or suffix with the club's longest word, or a word with a neighbour's first or last letter.
    """

    def build_word_keys(word: Column, word_index: Column) -> Column:
        neighbours = [
            get("words", pmod(word_index + offset, size("words"))) for offset in (-1, 1)
        ]
        key_specs = [
            (col("club_word"), word, lit(3)),
            *((word, neighbour, lit(1)) for neighbour in neighbours),
        ]
        prefix_keys = [
            xxhash64(full_word, left(text, length))
            for full_word, text, length in key_specs
        ]
        return array(
            *prefix_keys,
            *(
                xxhash64(right(text, length), full_word)
                for full_word, text, length in key_specs
            )
        )

    words = coalesce(nullif(split_on_non_letters(name), array()), array(name))
    club_words = transform(
        split_on_non_letters(club),
        lambda word: record(length=F.length(word), word=word),
    )
    tokenized = rows.withColumns(
        {"words": words, "club_word": array_max(club_words)["word"]}
    )
    return tokenized.select(
        *rows.columns,
        explode(array_distinct(flatten(transform("words", build_word_keys))))
    )


def generate_candidate_pairs(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join probes to candidates on blocking keys. A pair appears once per shared key."""
    keyed_probes = _with_blocking_keys(probes, *PROBE)
    keyed_candidates = _with_blocking_keys(candidates, "match", "match_club")
    return salted_join(keyed_probes, keyed_candidates, "col", *PROBE).select(
        *PROBE, *_CANDIDATE
    )


def find_unresolved_probes(
    best: DataFrame, min_score: float, known_from: float = NEAR_NAME
) -> DataFrame:
    """Return probes for which a name ratio below ``known_from`` could still reach ``floor``, their best score so far.

    A perfect score is always final: only an identical name can tie it, and identical names share a blocking key.
    """
    upper_bound = (
        known_from * NAME_WEIGHT + when(isnull("club"), 0).otherwise(100) * CLUB_WEIGHT
    )
    lower_bound = greatest("match_score", lit(float(min_score))).alias("floor")
    probe_bounds = best.filter("match_score < 100").select(*PROBE, lower_bound)
    return probe_bounds.filter(upper_bound > col("floor") - 10.0**-SCORE_DECIMALS)


def _partition_index(candidates: DataFrame) -> tuple[DataFrame, int, int]:
    """Range partition the candidates evenly (``part``) and return them with their row and partition counts.

    Range partitioning keeps small clubs together and splits large ones.
    """
    num_candidates = candidates.count()
    num_cores = candidates.sparkSession.sparkContext.defaultParallelism
    num_tiles = max(num_candidates, 1) / TILE_CANDIDATES
    parts = min(
        ceil(num_tiles / _LEAST_PART),
        num_cores * min(ceil(num_tiles / num_cores), PARTS_PER_CORE),
    )
    partitioned = candidates.repartitionByRange(
        parts, "match_club", F.length("match"), "row_id"
    )
    return (
        materialize(partitioned.withColumn("part", spark_partition_id() % parts)),
        num_candidates,
        parts,
    )


def _search_index(
    probes: DataFrame, index: DataFrame, candidates: int, parts: int, known_from: float
) -> DataFrame:
    """Search every index partition with every probe block, report search metrics, and return each tile's best matches."""
    num_probes = probes.count()
    num_blocks = 1 + num_probes // (TILE_PROBES * TILES_PER_BLOCK)
    probes = probes.select(
        "*",
        hash_salt(lit(num_blocks), *PROBE).alias("block"),
        explode_salts(lit(parts)).alias("part"),
    )
    combined = probes.unionByName(
        index.withColumn("block", explode_salts(lit(num_blocks))),
        allowMissingColumns=True,
    )
    # The data is small but CPU-intensive, so assign partition IDs explicitly instead of partitioning by size or hash.
    partitioned = combined.withColumn(
        "task", col("block") * parts + col("part")
    ).repartitionById(num_blocks * parts, "task")
    ordered = partitioned.sortWithinPartitions(
        isnotnull("match"), "match_club", F.length("match"), "row_id"
    )
    search_partition = partial(
        swept_winners,
        tile_players=TILE_PROBES,
        tile_candidates=TILE_CANDIDATES,
        known_from=known_from,
    )
    matches = ordered.select(*PROBE, "floor", *_CANDIDATE).mapInArrow(
        search_partition, WINNER_SCHEMA
    )
    matches, metrics = materialize_with_metrics(
        matches, **{metric: sum_or_zero(metric) for metric in EFFORT}
    )
    report(
        "Search for distant names",
        {"probes": num_probes, "candidates": candidates, **metrics},
    )
    return matches.filter("name IS NOT NULL").drop(*EFFORT)


def update_best_matches(
    current_matches: DataFrame, candidates: DataFrame, min_score: float = 0
) -> DataFrame:
    """Update ``current_matches`` against additional candidates. Results are exact for scores of at least ``min_score``."""
    probes = current_matches.select(*PROBE)
    use_similarity_join = probes.count() <= FEW_PROBES
    blocking_pairs, similar_name_pairs, index = run_concurrently(
        probes.sparkSession,
        lambda: generate_candidate_pairs(probes, candidates),
        lambda: (
            [generate_candidate_name_pairs(probes, candidates, NEAR_NAME)]
            if use_similarity_join
            else []
        ),
        lambda: _partition_index(candidates),
    )
    best = materialize(
        _best_per_probe(
            _scored(union_all([blocking_pairs, *similar_name_pairs])).unionByName(
                current_matches
            )
        )
    )
    known_from = NEAR_NAME if use_similarity_join else 100
    return _best_per_probe(
        best.unionByName(
            _search_index(
                find_unresolved_probes(best, min_score, known_from), *index, known_from
            )
        )
    )


def exact_winners(
    probes: DataFrame, candidates: DataFrame, min_score: float = 0
) -> DataFrame:
    """Find the same best matches as an all-pairs comparison, omitting probes whose best score is below ``min_score``."""
    empty_match = dict.fromkeys(("row_id", "last_tie"), lit(None).cast("BIGINT")) | {
        "match_score": lit(0.0)
    }
    return update_best_matches(
        probes.withColumns(empty_match), candidates, min_score
    ).filter(col("match_score") >= min_score)


def approximate_winners(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find each probe's best match among candidates that share a blocking key, omitting probes that have none."""
    return _best_per_probe(_scored(generate_candidate_pairs(probes, candidates)))


def find_best_matches(
    players: DataFrame, snapshot: DataFrame, search: Search = exact_winners
) -> DataFrame:
    """Join each (``player_id``, ``player_name``, ``team_name``) to its best snapshot row, with ``match_score`` and ``band``.

    Ties go to the lowest ``row_id``. If the search finds no score above 0, the score and the snapshot's columns are
    null.
    """
    players, provider_rows = materialize_all(
        players.withColumns(
            {"name": folded("player_name"), "club": folded("team_name")}
        ),
        snapshot.filter("player IS NOT NULL").withColumns(
            {"match": folded("player"), "match_club": folded("team")}
        ),
    )
    probes, candidates = materialize_all(
        players.filter("name IS NOT NULL").select(*PROBE).distinct(),
        provider_rows.groupBy("match", "match_club").agg(
            F.min("row_id").alias("row_id")
        ),
    )
    # A struct join key makes the comparison on club null-safe.
    probe_key = struct(*PROBE)
    score = col("match_score")
    best_matches = (
        search(probes, candidates)
        .filter(score > 0)
        .select(probe_key.alias("probe"), "row_id", score)
    )
    best_matches = materialize_with_size(best_matches)
    matched = lookup_join(
        players.withColumn("probe", probe_key),
        best_matches,
        "probe",
        spread_by="player_id",
    ).drop("probe", *PROBE)
    filtered_snapshot = bloom_filter_by_keys(
        provider_rows.drop("match", "match_club"), best_matches.rows, "row_id"
    )
    linked = lookup_join(matched, filtered_snapshot, "row_id", spread_by="player_id")
    band_conditions = {
        band: zeroifnull(score) >= threshold for band, threshold in BANDS.items()
    }
    return linked.withColumn("band", first_matching_label(band_conditions))
