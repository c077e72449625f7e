"""Tests for non-negative least squares and the scorecard weights learned with it."""

import numpy as np
import pytest

from tests.brute_force.seasons import fit_non_negative_least_squares
from tests.support.compare import rows_of
from touchline.operators.frames import create_local_df
from touchline.operators.learned_weights import learn_weights, with_learned_weights
from touchline.operators.regression import Moments, fit_non_negative
from touchline.operators.scorecard import Scorecard, Term
from touchline.plans import backtest
from touchline.sources.store import Store


def moments_of(rows: np.ndarray) -> Moments:
    centred = rows - rows.mean(axis=0)
    return Moments(
        len(rows),
        rows.mean(axis=0),
        centred.T @ centred,
        rows.min(axis=0),
        rows.max(axis=0),
    )


@pytest.mark.parametrize("seed", range(40))
def test_fit_from_pooled_moments_matches_brute_force_reference(seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(rng.choice([4, 9, 60]), 7)) @ rng.normal(size=(7, 7)) + 100
    x[:, 0], x[:, 1] = 0.1, x[:, 2] * rng.choice([-1, 2])
    y = x @ rng.normal(size=7) + rng.normal(size=len(x))
    model = fit_non_negative(
        Moments.pooled(map(moments_of, np.array_split(np.column_stack([x, y]), 3)))
    )
    reference_fit = fit_non_negative_least_squares(x, y)
    assert min(model.coefficients) == model.coefficients[0] == 0
    assert model.intercept + x @ model.coefficients == pytest.approx(
        reference_fit[0] + x @ reference_fit[1:], abs=1e-5
    )


def test_recovers_true_weights_and_falls_back_to_manual_weights_for_other_roles(spark):
    rng, rows = np.random.default_rng(1), []
    role_specs = {
        "planted": (40, [3, 1]),
        "harmful": (40, [-2, -2]),
        "flat": (10, [0, 0]),
        "few": (9, [1, 1]),
    }
    for role, (count, slopes) in role_specs.items():
        rows += [
            (role, x.tolist(), float(x.mean()), float(20 + x @ slopes))
            for x in rng.uniform(0, 10, (count, 2))
        ]
    schema = "row_id BIGINT, role_code STRING, features ARRAY<DOUBLE>, raw_score DOUBLE, next_min_pct DOUBLE"
    roles = ["planted", "harmful", "flat", "few", "unseen"] * 2
    scorecard = Scorecard(
        "by hand",
        tuple(
            Term(term_id, role, "ppm", 3.0, 0.5) for term_id, role in enumerate(roles)
        ),
    )

    terms = learn_weights(
        create_local_df(
            spark, [(row_id, *row) for row_id, row in enumerate(rows)], schema
        ),
        scorecard,
    )

    assert terms[0][4:9] == pytest.approx((40, 20, 3, 0.75, 0), abs=1e-9)
    assert terms[0].hand_rmse > 1
    assert (terms[1].coefficient, terms[1].learned_weight) == (0, None)
    assert [term[4:] for term in terms[2:5]] == [
        (10, 20, 0, None, 0, 0),
        (9, *[None] * 5),
        (0, *[None] * 5),
    ]
    weights = [term.weight for term in with_learned_weights(scorecard, terms).terms]
    assert weights == pytest.approx([0.75, *[0.5] * 4, 0.25, *[0.5] * 4])


def test_learned_scorecard_can_be_unioned_with_stored_scorecards(
    spark, odd_dir, tmp_path, reported
):
    terms = rows_of(
        backtest.learn_score_weights(spark, odd_dir, str(tmp_path)).orderBy("term_id")
    )
    output_store = Store(spark, str(tmp_path))
    scorecards_df = (
        Store(spark, odd_dir)
        .read("scorecards")
        .unionByName(output_store.read(backtest.LEARNED_SCORECARD_TABLE))
    )
    manual_terms, learned_terms = (
        Scorecard.load(scorecards_df, name).terms for name in ("backtest", "learned")
    )
    for before, after, term in zip(manual_terms, learned_terms, terms, strict=True):
        assert (after.role_code, after.metric, after.cap) == (
            before.role_code,
            before.metric,
            before.cap,
        )
        assert after.weight == (
            before.weight if term["learned_weight"] is None else term["learned_weight"]
        )
    assert scorecards_df.count() == scorecards_df.select("term_id").distinct().count()
    assert not output_store.has("scorecards")
    assert "Held-out error of FW: learned=" in reported.text
