"""League, season and player population constants shared by all jobs."""

from typing import NamedTuple


class League(NamedTuple):
    """A tracked league, with its code in each source and the number of matches per club per season."""

    label: str
    export_code: str
    provider_code: str
    matchdays: int


LEAGUES = (
    League("Ligue 1", "fr Ligue 1", "FRA-Ligue 1", 34),
    League("Premier League", "eng Premier League", "ENG-Premier League", 38),
    League("La Liga", "es La Liga", "ESP-La Liga", 38),
    League("Serie A", "it Serie A", "ITA-Serie A", 38),
    League("Bundesliga", "de Bundesliga", "GER-Bundesliga", 34),
)
EXPORT_CODES = tuple(league.export_code for league in LEAGUES)
PROVIDER_CODES = tuple(league.provider_code for league in LEAGUES)
LEAGUE_BY_CODE = {
    code: league
    for league in LEAGUES
    for code in (league.export_code, league.provider_code)
}
DEFAULT_MATCHDAYS = 38

NEXT_SEASON = "2627"
STORED_SEASON = "2526"
PRIOR_SEASON = "2425"

OUTFIELD_POSITIONS = ("FW", "MF", "DF")
POSITIONS = (*OUTFIELD_POSITIONS, "GK")

# Metrics that the expected-goals (xG) provider adds to each fact row.
XG_METRICS = ("xg", "xa", "npxg", "np_goals", "xg_buildup")
# Minimum fraction of regular players' rows that must have xG metrics.
COVERAGE_TARGET = 0.95

YOUNG_AGE_THRESHOLD = 20
MIN_REGULAR_MINUTES = 200
LEADERBOARD_SIZE = 10
