"""Two-way effects model that separates venue performance from game popularity.

A game's mean log turnover in a venue is modelled as an overall mean plus a venue effect plus a game
effect, with a ridge penalty on all effects. There is one coefficient per venue and per game, so they
stay in DataFrames throughout; only three scalars per iteration are collected to the driver.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorledger.functions.expressions import aliased_exprs
from floorledger.operators.skew import as_lookup
from floorledger.sources.scratch import materialize

MAX_ITERATIONS = 1_000


def fit_venue_game_effects(
    staged: DataFrame, penalty: float = 2.0, tolerance: float = 1e-8
) -> DataFrame:
    """Return one row per venue and per game, with its ``pair_count`` and multiplicative turnover ``factor``.

    Every effect is within ``tolerance`` of the exact solution.
    """
    pairs = materialize(
        staged.filter("turnover_sum > 0")
        .groupBy(*aliased_exprs(venue="venue_code", game="egm_description"))
        .agg(*aliased_exprs(level="avg(ln(turnover_sum))"))
    )
    global_mean = pairs.selectExpr("avg(level)").first()[0] or 0.0
    pairs = pairs.withColumn("level", F.col("level") - global_mean)

    games = _solve_game_effects(pairs, penalty, tolerance)
    venues = _fit_venue_effects(
        pairs.join(games.select("game", "effect"), "game"), "level - effect", penalty
    )
    output_exprs = ("pair_count", "exp(effect) AS factor")
    return venues.selectExpr(
        "'venue' AS effect_kind", "venue AS effect_name", *output_exprs
    ).union(games.selectExpr("'game'", "game", *output_exprs))


def _fit_venue_effects(pairs: DataFrame, target: str, penalty: float) -> DataFrame:
    """Fit venue effects to ``target``: its mean per venue, shrunk by the ridge penalty."""
    agg_exprs = aliased_exprs(
        pair_count="count(*)", effect=f"sum({target}) / (count(*) + {penalty}D)"
    )
    return as_lookup(pairs.groupBy("venue").agg(*agg_exprs))


def _solve_game_effects(
    pairs: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Solve the normal equations, with the venue effects eliminated, by preconditioned conjugate gradients.

    Alternating least squares would take hundreds of passes, because raising all venue effects and lowering
    all game effects barely changes the fit. This uses the Chronopoulos and Gear (1989) variant, which needs
    one materialization and one aggregation per iteration. The system is diagonally dominant by ``penalty``,
    so the largest residual divided by ``penalty`` bounds the error of every effect.
    """
    state = (
        pairs.join(
            _fit_venue_effects(pairs, "level", penalty).drop("pair_count"), "venue"
        )
        .groupBy("game")
        .agg(*aliased_exprs(pair_count="count(*)", residual="sum(level - effect)"))
        .selectExpr("*", "0D AS effect", "0D AS direction", "0D AS direction_response")
    )
    prev_rho, alpha = math.inf, 1.0
    for _ in range(MAX_ITERATIONS):
        state = materialize(_with_preconditioned_residual(pairs, state, penalty))
        max_residual, rho, curvature = state.selectExpr(
            "coalesce(max(abs(residual)), 0)",
            "sum(residual * guess)",
            "sum(response * guess)",
        ).first()
        if max_residual <= tolerance * penalty:
            return state
        beta = rho / prev_rho
        alpha = rho / (curvature - beta * rho / alpha)
        prev_rho = rho
        state = state.withColumns(
            {
                "direction": F.expr(f"guess + {beta}D * direction"),
                "direction_response": F.expr(
                    f"response + {beta}D * direction_response"
                ),
            }
        ).selectExpr(
            "game",
            "pair_count",
            f"residual - {alpha}D * direction_response AS residual",
            f"effect + {alpha}D * direction AS effect",
            "direction",
            "direction_response",
        )
    raise ArithmeticError(f"The effects did not settle within {MAX_ITERATIONS} steps.")


def _with_preconditioned_residual(
    pairs: DataFrame, state: DataFrame, penalty: float
) -> DataFrame:
    """Add the diagonally preconditioned residual (``guess``) and its product with the system matrix (``response``)."""
    state = state.selectExpr("*", f"residual / (pair_count + {penalty}D) AS guess")
    venues = _fit_venue_effects(
        pairs.join(state.select("game", "guess"), "game"), "guess", penalty
    )
    venue_effect_sums = (
        pairs.join(venues, "venue")
        .groupBy("game")
        .agg(*aliased_exprs(absorbed="sum(effect)"))
    )
    return state.join(venue_effect_sums, "game").selectExpr(
        *state.columns, "residual - absorbed AS response"
    )
