"""Default scorecards used to seed a new store. Once installed they are table rows and should be tuned there."""

from collections.abc import Iterator

# The (metric, cap, weight) terms for each scorecard and role, in summation order.
TERMS = {
    "current": {
        "FW": (
            ("np_goals_p90", 0.6, 0.25),
            ("npxg_p90", 0.7, 0.07),
            ("shots_p90", 4.0, 0.08),
            ("shot_accuracy", None, 0.10),
            ("assists_p90", 0.3, 0.15),
            ("min_pct", 100.0, 0.15),
            ("ppm", 3.0, 0.05),
        ),
        "MF_DEF": (
            ("tackles_p90", 2.2, 0.25),
            ("interceptions_p90", 1.7, 0.25),
            ("fouls_drawn_p90", 3.0, 0.10),
            ("fouls_committed_p90", 2.3, 0.05),
            ("ppm", 3.0, 0.10),
            ("min_pct", 100.0, 0.10),
        ),
        "MF_OFF": (
            ("attack_p90", 1.0, 0.35),
            ("shots_p90", 3.0, 0.25),
            ("fouls_drawn_p90", 2.5, 0.10),
            ("ppm", 3.0, 0.05),
            ("min_pct", 100.0, 0.10),
        ),
        "DF": (
            ("tackles_p90", 2.3, 0.22),
            ("interceptions_p90", 1.8, 0.20),
            ("fouls_drawn_p90", 1.3, 0.08),
            ("fouls_committed_p90", 2.0, 0.05),
            ("crosses_p90", 3.0, 0.10),
            ("ppm", 3.0, 0.10),
            ("min_pct", 100.0, 0.10),
        ),
    },
    # Legacy settings, preserved unchanged: the MF_OFF weights sum to 1.05.
    "backtest": {
        "FW": (
            ("shots_p90", 5.0, 0.25),
            ("goals_p90", 1.0, 0.25),
            ("assists_p90", 0.8, 0.15),
            ("min_pct", 100.0, 0.15),
            ("ppm", 3.0, 0.05),
        ),
        "MF_DEF": (
            ("tackles_p90", 4.0, 0.25),
            ("interceptions_p90", 3.0, 0.25),
            ("fouls_drawn_p90", 3.0, 0.10),
            ("fouls_committed_p90", 4.0, 0.05),
            ("ppm", 3.0, 0.10),
            ("min_pct", 100.0, 0.10),
        ),
        "MF_OFF": (
            ("tackles_p90", 4.0, 0.10),
            ("interceptions_p90", 3.0, 0.10),
            ("attack_p90", 1.0, 0.25),
            ("shots_p90", 3.0, 0.20),
            ("fouls_drawn_p90", 3.0, 0.10),
            ("ppm", 3.0, 0.05),
            ("min_pct", 100.0, 0.10),
        ),
        "DF": (
            ("tackles_p90", 4.0, 0.22),
            ("interceptions_p90", 3.0, 0.20),
            ("fouls_drawn_p90", 3.0, 0.08),
            ("fouls_committed_p90", 4.0, 0.05),
            ("crosses_p90", 3.0, 0.10),
            ("ppm", 3.0, 0.10),
            ("min_pct", 100.0, 0.10),
        ),
    },
}
# The last term of every role.
AGE_TERM = ("age_bonus", 2.0, 0.15)


def standard_terms() -> Iterator[tuple]:
    """Yield (scorecard, role_code, metric, cap, weight) for every term, in order."""
    for scorecard, roles in TERMS.items():
        for role, terms in roles.items():
            for term in (*terms, AGE_TERM):
                yield scorecard, role, *term
