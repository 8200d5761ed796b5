"""Imputation of games played and anomaly scoring for audits, based on how a machine's three meters relate.

Each game has a typical stake and a typical hold, so turnover predicts both games played and revenue.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorledger.functions.expressions import TOTALS, sum_measures, aliased_exprs
from floorledger.functions.names import normalize_name
from floorledger.operators.bloom import split_by_bloom_filter
from floorledger.operators.running import select_with_row_number
from floorledger.operators.skew import as_lookup
from floorledger.schema import KEY_COLUMNS, MAX_PLAUSIBLE_GAMES
from floorledger.sources.scratch import materialize

_VALID_GAMES_CONDITION = (
    f"(games_played_sum BETWEEN 1 AND {MAX_PLAUSIBLE_GAMES}) IS TRUE"
)
_LOG_RATE = "ln(games_played_sum / double(turnover_sum))"

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Lower bound on a game's spread, so that tiny deviations do not produce huge scores.
_MIN_SPREAD = 0.01
# The z-score assigned to a null meter when another meter shows play.
_MISSING_METER_PENALTY = 5.0


def impute_games_played(staged: DataFrame, train_cutoff: date) -> DataFrame:
    """Predict games played for rows with positive turnover that are outside the training set.

    ``row_role`` is ``repair`` where the count is missing or implausible, and ``holdout`` for valid counts on or
    after ``train_cutoff``, which are used for evaluation. A game's rate is the geometric mean of its games per unit
    of turnover; an unseen name falls back to the rate of its normalized name, then to the global rate.
    """
    with_turnover = staged.filter("turnover_sum > 0")
    is_training = f"{_VALID_GAMES_CONDITION} AND bus_date < DATE '{train_cutoff}'"
    game_stats = materialize(
        with_turnover.groupBy("egm_description")
        .agg(
            *aliased_exprs(
                total=f"sum(IF({is_training}, {_LOG_RATE}, NULL))",
                examples=f"count_if({is_training})",
            )
        )
        .withColumn("form", normalize_name("egm_description"))
    )
    pooled_mean = "try_divide(sum(total), sum(examples))"
    global_mean = game_stats.selectExpr(pooled_mean).first()[0] or 0.0
    rates = materialize(
        game_stats.join(
            as_lookup(
                game_stats.groupBy("form").agg(*aliased_exprs(of_form=pooled_mean))
            ),
            "form",
        ).selectExpr(
            "egm_description",
            f"exp(coalesce(try_divide(total, examples), of_form, {global_mean}D)) AS rate",
        )
    )
    return (
        with_turnover.filter(f"NOT ({is_training})")
        .join(rates, "egm_description", "left")
        .selectExpr(
            *KEY_COLUMNS,
            "turnover_sum",
            "games_played_sum",
            f"IF({_VALID_GAMES_CONDITION}, 'holdout', 'repair') AS row_role",
            f"least(double(turnover_sum) * rate, {MAX_PLAUSIBLE_GAMES}) AS predicted_games",
        )
    )


def compute_anomaly_scores(
    staged: DataFrame, min_examples: int = 30, audit_threshold: float = 4.0
) -> DataFrame:
    """Score every machine-day by the inconsistency between its meters, and rank them all for audit.

    The score combines the robust z-scores of games and revenue against the values predicted from turnover, and
    ``suspect_meter`` names the meter that deviates most. Per-game baselines use medians and quartiles so that
    faulty readings do not skew them. A game with fewer than ``min_examples`` rows uses the median baseline across
    games. A missing value is suspect if another meter shows play. ``audit_rank`` is 1 for the highest score, and
    ``worth_audit`` flags scores at or above ``audit_threshold``; lower scores are considered normal variation.
    """
    with_baselines = _build_baseline_lookup(
        _compute_game_baselines(staged), min_examples
    )
    reading_cols = [*KEY_COLUMNS, *TOTALS]
    # The derived columns are larger than the readings, so drop them here and recompute them after ranking.
    scores = _score_machine_days(
        with_baselines(_aggregate_machine_days(staged))
    ).select(*reading_cols, "anomaly_score")
    ranked = select_with_row_number(
        scores, "audit_rank", [F.desc("anomaly_score"), *KEY_COLUMNS], reading_cols
    )
    return _score_machine_days(with_baselines(ranked), "audit_rank").withColumn(
        "worth_audit", F.col("anomaly_score") >= audit_threshold
    )


def _aggregate_machine_days(staged: DataFrame) -> DataFrame:
    """Sum the measures per key. Only possible duplicates are shuffled in full; other rows shuffle just a key hash."""
    hashed = staged.withColumn("_key_hash", F.xxhash64(*KEY_COLUMNS))
    duplicate_hashes = materialize(
        hashed.groupBy("_key_hash").count().filter("count > 1").select("_key_hash")
    )
    maybe_duplicates, unique = split_by_bloom_filter(
        hashed, duplicate_hashes, duplicate_hashes.count()
    )
    return (
        maybe_duplicates.groupBy(*KEY_COLUMNS)
        .agg(*sum_measures())
        .union(unique.select(*KEY_COLUMNS, *aliased_exprs(**TOTALS)))
    )


def _score_machine_days(machine_days: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Score machine-days against their joined baseline columns, keeping ``passthrough_cols`` in the output."""
    games_error = (
        f"abs({_signed_log_sql('games')} - {_signed_log_sql('expected_games')})"
    )
    hold_error = "abs(revenue - expected_revenue) / greatest(abs(turnover), 1)"
    return (
        machine_days.select(
            "*",
            *aliased_exprs(
                expected_games="turnover * exp(rate)",
                expected_revenue="turnover * hold",
            ),
        )
        .selectExpr(
            "*",
            f"coalesce({games_error} / greatest(rate_spread, {_MIN_SPREAD}), {_missing_meter_penalty_sql('games')}) AS games_off",
            f"coalesce({hold_error} / greatest(hold_spread, {_MIN_SPREAD}), {_missing_meter_penalty_sql('revenue')}) AS revenue_off",
            f"{_missing_meter_penalty_sql('turnover')} AS turnover_off",
        )
        .selectExpr(
            *KEY_COLUMNS,
            *TOTALS,
            "expected_games",
            "expected_revenue",
            "hypot(hypot(games_off, revenue_off), turnover_off) AS anomaly_score",
            "CASE WHEN turnover_off > 0 THEN 'turnover' WHEN games_off > revenue_off THEN 'games' "
            "WHEN revenue_off > 0 THEN 'revenue' END AS suspect_meter",
            *passthrough_cols,
        )
    )


def _missing_meter_penalty_sql(meter: str) -> str:
    return f"IF({meter} IS NULL AND ({' OR '.join(f'{name} != 0' for name in TOTALS)}), {_MISSING_METER_PENALTY}D, 0D)"


def _compute_game_baselines(staged: DataFrame) -> DataFrame:
    """Compute the median and IQR-based spread of each game's log games-per-turnover rate and of its hold."""
    ratios = {"rate": _LOG_RATE, "hold": "double(gmp_sum) / double(turnover_sum)"}
    quartiles = {
        name: f"percentile_approx({ratio}, array(0.25, 0.5, 0.75), 1000)"
        for name, ratio in ratios.items()
    }
    return materialize(
        staged.filter(
            f"turnover_sum > 0 AND {_VALID_GAMES_CONDITION} AND gmp_sum IS NOT NULL"
        )
        .groupBy("egm_description")
        .agg(*aliased_exprs(examples="count(*)", **quartiles))
        .selectExpr(
            "egm_description",
            "examples",
            *[
                f"({name}[2] - {name}[0]) / {_NORMAL_IQR} AS {name}_spread"
                for name in ratios
            ],
            *[f"{name}[1] AS {name}" for name in ratios],
        )
    )


def _build_baseline_lookup(
    baselines: DataFrame, min_examples: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins game baselines to rows, using the median baseline below ``min_examples``."""
    is_reliable = f"examples >= {min_examples}"
    median_exprs = [
        f"coalesce(percentile_approx({name}, 0.5) FILTER (WHERE {is_reliable}), percentile_approx({name}, 0.5), 0) AS {name}"
        for name in ("rate", "rate_spread", "hold", "hold_spread")
    ]
    default_baseline = baselines.selectExpr(*median_exprs).first().asDict()
    return lambda df: df.join(
        baselines.filter(is_reliable), "egm_description", "left"
    ).fillna(default_baseline)


def _signed_log_sql(expr: str) -> str:
    """Return SQL for a signed log1p, which handles the zero and negative readings of a faulty meter."""
    return f"signum({expr}) * log1p(abs(double({expr})))"
