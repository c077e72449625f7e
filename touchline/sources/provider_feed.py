"""Reader for the landed expected-goals feed, whose schema varies between provider releases."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from touchline.errors import MissingColumnError
from touchline.sources.store import Store

REQUIRED_COLUMNS = ("row_id", "fetched_at", "league", "season", "player", "xg")


class ProviderFeed(NamedTuple):
    """Feed records with the declared schema, and the lowercase names of the columns present in at least one file."""

    pulls: DataFrame
    delivered_columns: frozenset[str]


def read_provider_feed(store: Store) -> ProviderFeed:
    """Read ``xg_feed``. Column names are case-insensitive, and optional columns missing from a file are null."""
    delivered_columns = frozenset(
        column.lower() for column in store.read_as_stored("xg_feed").columns
    )
    missing = [column for column in REQUIRED_COLUMNS if column not in delivered_columns]
    if missing:
        raise MissingColumnError(
            f"xg_feed has no column {', '.join(missing)}; it has {', '.join(sorted(delivered_columns))}"
        )
    return ProviderFeed(store.read("xg_feed"), delivered_columns)
