"""Extract the latest content of each page stored from the profile site.

Pages are parsed in the scan tasks, before deduplicating to the latest fetch per key. This parses a few superseded pages
unnecessarily, but only the extracted fields are shuffled, never the HTML.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    posexplode,
    replace,
    when,
)

from touchline.functions.expressions import named
from touchline.functions.markup import (
    extract_raw_portrait_url,
    parse_search_results,
    decode_url_entities,
)
from touchline.operators.ranking import last_per_key

# The site encodes the portrait size in the URL path.
SMALLER_SIZES = ("/header/", "/medium/", "/small/")
LARGEST_SIZE = "/big/"


def fetch_succeeded() -> Column:
    """Return whether a fetch has HTTP status 200 and an HTML body. The result is never null."""
    return col("http_status").eqNullSafe(200) & isnotnull("html")


def current_searches(fetches: DataFrame) -> DataFrame:
    """Return one row per search ``page_key``, from its latest successful fetch. Supports streaming input.

    ``fetched`` is false if all its fetches failed. ``result_rows`` and ``candidates`` are null without a result table.
    """
    succeeded = fetch_succeeded()
    parsed_cols = {
        "fetched": succeeded,
        "results": parse_search_results(when(succeeded, col("html"))),
    }
    parsed_df = fetches.filter("page_kind = 'search'").select(
        "page_key", "fetched_at", "fetch_id", *named(parsed_cols)
    )
    latest_df = last_per_key(
        parsed_df, ["page_key"], "fetched", "fetched_at", "fetch_id"
    )
    return latest_df.select("page_key", "fetched", "fetch_id", "results.*")


def explode_candidates(searches_df: DataFrame) -> DataFrame:
    """Explode each current search into one row per candidate, numbered from 1 in page order."""
    exploded_df = searches_df.select(
        "page_key", "fetch_id", posexplode("candidates").alias("index", "candidate")
    )
    return exploded_df.select(
        "page_key", (col("index") + 1).alias("candidate_no"), "fetch_id", "candidate.*"
    )


def portraits(fetches: DataFrame) -> DataFrame:
    """Return one row per successfully fetched profile, with the URL of its portrait in the largest size."""
    image_url = decode_url_entities(col("address"))
    for size in SMALLER_SIZES:
        image_url = replace(image_url, lit(size), lit(LARGEST_SIZE))
    profiles_df = (
        fetches.filter("page_kind = 'profile'")
        .filter(fetch_succeeded())
        .withColumnRenamed("page_key", "profile_path")
    )
    parsed_df = profiles_df.select(
        "profile_path",
        "fetched_at",
        "fetch_id",
        extract_raw_portrait_url("html").alias("address"),
    )
    latest_df = last_per_key(parsed_df, ["profile_path"], "fetched_at", "fetch_id")
    return latest_df.select("profile_path", "fetch_id", image_url.alias("image_url"))


def fetch_health(fetches: DataFrame) -> DataFrame:
    """Count fetches, failures, rate-limited requests and timeouts per day and page kind. Supports streaming input."""
    return fetches.groupBy(
        col("fetched_at").cast("DATE").alias("fetch_day"), "page_kind"
    ).agg(
        count("*").alias("fetches"),
        count_if(~fetch_succeeded()).alias("failed"),
        count_if(col("http_status") == 429).alias("rate_limited"),
        count_if(isnull("http_status")).alias("timeouts"),
    )
