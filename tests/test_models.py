"""Tests for model training, hyperparameter search, persistence and scoring."""

import itertools
import random
from dataclasses import asdict, replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from swipewatch.models import bins, boosting, row_blocks, search, supplied
from swipewatch.models.boosting import Fit, TreeSettings
from swipewatch.models.classifiers import LogisticModel, Split, TreeEnsemble
from swipewatch.models.registry import ModelRegistry
from swipewatch.models.run_log import RunLog
from swipewatch.operators.features import RISK_FEATURES, RISK_LABEL
from swipewatch.sources.tables import create_small_df
from tests.support import START, collect_sorted

SMALL_ENSEMBLE = TreeEnsemble(
    ("a", "b"),
    -0.5,
    (Split("a", 1.0, True, -1.0, Split("b", 0.1, False, 0.25, 2.0)), 0.125),
)


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def generate_night_fraud_data(size=600):
    """Yield (*features, label, fold) rows where most fraud is foreign, large and at night."""
    rng = random.Random(11)
    for i in range(size):
        flags = [rng.randrange(2) for _ in range(5)]
        hour = rng.randrange(24)
        avg_amount = rng.choice([-5.0, 0.0, 30.0, 512.0, 9e9])
        is_fraud = (flags[1] and hour < 9 and avg_amount >= 512) or rng.random() < 0.01
        features = (*flags, hour, rng.randrange(8), avg_amount, rng.choice([0.0, 7.5]))
        yield (*map(float, features), int(is_fraud), i % 3)


@pytest.fixture(scope="module")
def rows(spark):
    features = ", ".join(f"{name} double" for name in RISK_FEATURES)
    return create_small_df(
        spark,
        list(generate_night_fraud_data()),
        f"{features}, {RISK_LABEL} int, fold int",
    )


def generate_training_df(spark, size, label, **features):
    """Build training data from SQL expressions over ``id``. Unspecified features default to 0."""
    columns = [f"double({features.get(name, 0)}) AS {name}" for name in RISK_FEATURES]
    return spark.range(size).selectExpr(
        *columns, f"int({label}) AS {RISK_LABEL}", "id % 3 AS fold"
    )


def fit_reference_boosting(matrix, train_mask, params):
    """Return per-row log odds from pipelined tree boosting with exact greedy split finding."""
    labels = matrix[:, 9]
    pos_weight = (1 - labels[train_mask]).sum() / labels[train_mask].sum()
    weights = np.where(labels, pos_weight, 1.0) * train_mask
    log_odds = np.zeros(len(matrix))
    left_masks = [
        column <= value for column in matrix.T[:9] for value in np.unique(column)
    ]

    def score_node(mask):
        return gradient[mask].sum() ** 2 / (hessian[mask].sum() + 1)

    def split_node(node):
        def gain(children):
            is_valid = all(
                hessian[child].sum() >= params.min_child_weight for child in children
            )
            return is_valid * round(
                sum(map(score_node, children)) - score_node(node), 9
            )

        best_split = max(((node & left, node & ~left) for left in left_masks), key=gain)
        return best_split if gain(best_split) > params.min_gain else [node]

    trees = [[labels >= 0] for _ in range(params.trees)]
    for step in range(params.trees + params.depth - 1):
        probs = sigmoid(log_odds)
        completed_idx = step - params.depth + 1
        gradient, hessian = weights * (probs - labels), weights * probs * (1 - probs)
        for tree in trees[max(completed_idx, 0) : step + 1]:
            tree[:] = [child for node in tree for child in split_node(node)]
        for leaf in trees[completed_idx] if completed_idx >= 0 else []:
            value = -gradient[leaf].sum() / (hessian[leaf].sum() + 1)
            log_odds[leaf] += params.learning_rate * value
    return log_odds


def test_split_routes_left_below_threshold_and_nulls_in_default_direction(spark):
    leaves = {
        (0.5, 9.0): -1,
        (None, 9.0): -1,
        (1.0, 0.0): 0.25,
        (1.0, 0.1): 2,
        (1.0, None): 2,
    }
    scored_df = create_small_df(spark, list(leaves), "a double, b double").select(
        SMALL_ENSEMBLE.probability()
    )
    expected = [sigmoid(-0.5 + leaf + 0.125) for leaf in leaves.values()]
    assert [row[0] for row in scored_df.collect()] == pytest.approx(expected)


def test_supplied_model_receives_features_in_order(rows):
    weights = np.arange(1.0, 10.0)
    scored_df = rows.select(
        supplied.supplied_probability(lambda matrix: matrix @ weights)
    )
    expected = [weights @ row[:9] for row in generate_night_fraud_data()]
    assert [row[0] for row in scored_df.collect()] == pytest.approx(expected)


@pytest.mark.parametrize("offset", [520, -1e7, 5e9])
def test_split_thresholds_adapt_to_training_data(spark, offset):
    df = generate_training_df(spark, 480, "id > 240", avg_amount_user=f"{offset} + id")

    def count_errors(max_bins):
        (model,) = boosting.fit_multiple(
            df, [Fit(TreeSettings(trees=1, depth=1))], max_bins
        )
        assert model.importances["avg_amount_user"] == 1
        return df.filter(
            F.round(model.ensemble.probability()) != col(RISK_LABEL)
        ).count()

    assert count_errors(bins.MAX_BINS) <= 480 / bins.MAX_BINS / 2
    assert count_errors(512) == 0


def test_splits_on_rare_flag_missing_from_binning_sample(spark, monkeypatch):
    monkeypatch.setattr(bins, "SAMPLED_PER_BIN", 1)
    df = generate_training_df(spark, 40_000, "id = 7", is_high_value="id = 7")
    model = boosting.fit_trees(df, TreeSettings(trees=1, depth=1))
    assert model.importances["is_high_value"] == 1


def test_duplicate_rows_are_subsampled_independently(spark):
    df = generate_training_df(spark, 20_000, "id % 2", is_rapid_tx="id % 2")
    params = TreeSettings(trees=1, depth=1, learning_rate=1, row_share=0.6)
    (stump,) = boosting.fit_trees(df, params).ensemble.trees
    # In the first tree, a pure leaf with n rows has the absolute value (n / 2) / (n / 4 + 1).
    sample_sizes = [
        4 * abs(leaf) / (2 - abs(leaf)) for leaf in (stump.left, stump.right)
    ]
    assert sample_sizes == pytest.approx([6_000, 6_000], rel=0.03)


def test_fits_all_folds_with_single_positive_row(spark):
    fold_models = boosting.fit_per_fold(
        generate_training_df(spark, 9, "id = 0"), TreeSettings(trees=2)
    )
    assert [model.classes for model in fold_models] == [(6, 0), (5, 1), (5, 1)]
    assert {
        importance for model in fold_models for importance in model.importances.values()
    } == {0}


def test_search_matches_reference_boosting(rows):
    params = TreeSettings(
        trees=6, depth=3, learning_rate=0.3, min_gain=0.5, min_child_weight=12
    )
    result = search.search(rows, [params])
    matrix = np.array(list(generate_night_fraud_data()))
    labels, folds = matrix[:, 9], matrix[:, 10]

    probs = [
        row[0] for row in rows.select(result.best.ensemble.probability()).collect()
    ]
    assert probs == pytest.approx(
        sigmoid(fit_reference_boosting(matrix, folds >= 0, params)), 1e-5
    )

    def f1(fold):
        flagged = (fit_reference_boosting(matrix, folds != fold, params) > 0) & (
            folds == fold
        )
        return 2 * labels[flagged].sum() / (flagged.sum() + labels[folds == fold].sum())

    assert result.mean_f1[params] == pytest.approx(
        np.mean([f1(fold) for fold in range(3)])
    )


def test_search_selects_trees_deep_enough_for_feature_interaction(rows):
    deep_params = TreeSettings(trees=2, depth=3, row_share=0.8)
    shallow_params = replace(deep_params, trees=1, depth=1)
    result = search.search(rows, [shallow_params, deep_params])
    assert result.best.settings == deep_params
    assert result.mean_f1[deep_params] > 0.85 > 0.5 > result.mean_f1[shallow_params]
    informative_features = ("is_foreign_tx", "hour_of_day", "avg_amount_user")
    assert sum(result.best.importances.values()) == pytest.approx(1)
    assert sum(map(result.best.importances.get, informative_features)) > 0.8


def test_model_is_independent_of_partitioning_and_other_fits(rows, monkeypatch):
    spec = Fit(TreeSettings(trees=5, row_share=0.6, feature_share=0.6), held_out=1)
    (expected,) = boosting.fit_multiple(rows, [spec])
    monkeypatch.setattr(boosting, "MOST_TASK_LOAD", 200)
    monkeypatch.setattr(row_blocks, "_SUMS_PER_TASK", 3)
    assert (
        boosting.fit_multiple(rows.repartition(5), [Fit(TreeSettings(2)), spec])[1]
        == expected
    )


def test_identically_binned_rows_are_grouped_without_partition_skew(spark, monkeypatch):
    original_total = row_blocks.RowBlocks.total
    block_sizes = []

    def record_sizes_and_total(blocks, agg_fn):
        block_sizes[:] = original_total(
            blocks, lambda block: [(len(block.seeds), len(block.log_odds[0]))]
        )
        return original_total(blocks, agg_fn)

    monkeypatch.setattr(row_blocks.RowBlocks, "total", record_sizes_and_total)
    df = generate_training_df(
        spark, 20_000, "id < 1000", avg_amount_user="least(id, 2000)"
    )
    boosting.fit_trees(df, TreeSettings(trees=1, depth=1))
    row_counts, log_odds_counts = zip(*block_sizes)
    assert sum(row_counts) == 20_000 and max(row_counts) < 14_000
    assert sum(log_odds_counts) < bins.MAX_BINS


def test_grouping_identically_binned_rows_does_not_change_models(spark, monkeypatch):
    features = {"is_rapid_tx": "id % 2", "hour_of_day": "id % 5"}
    df = generate_training_df(spark, 300, "id % 10 = 1 OR id % 7 = 0", **features)
    param_sets = [
        TreeSettings(7, 2, row_share=0.6, feature_share=0.8),
        TreeSettings(3, 3),
    ]
    specs = [Fit(params, fold) for params in param_sets for fold in (1, None)]
    expected = boosting.fit_multiple(df, specs)
    original_as_blocks = row_blocks._as_blocks

    def as_single_row_blocks(partition, *args):
        return (
            block for row in partition for block in original_as_blocks([row], *args)
        )

    monkeypatch.setattr(row_blocks, "_as_blocks", as_single_row_blocks)
    assert boosting.fit_multiple(df, specs) == expected


def test_boosting_recovers_from_cache_eviction(rows, monkeypatch):
    params = TreeSettings(trees=5, depth=2, row_share=0.8)
    original_total = row_blocks.RowBlocks.total
    expected = boosting.fit_trees(rows, params)

    def total_and_unpersist(blocks, agg_fn):
        sums = original_total(blocks, agg_fn)
        blocks._blocks.unpersist(blocking=True)
        return sums

    monkeypatch.setattr(row_blocks, "CHECKPOINT_PASSES", 3)
    monkeypatch.setattr(row_blocks.RowBlocks, "total", total_and_unpersist)
    assert boosting.fit_trees(rows, params) == expected


def test_sampled_params_are_distinct_and_within_search_space():
    candidates = search.sample_tree_params()
    assert len(set(candidates)) == 20 and candidates == search.sample_tree_params()
    for name, value in itertools.chain.from_iterable(
        asdict(params).items() for params in candidates
    ):
        assert value in search.SEARCH_SPACE[name]


def test_registry_round_trips_models(spark, folder):
    registry = ModelRegistry(spark, folder)
    linear_model = LogisticModel(("b", "a"), 0.1, (0.3, -2.0))
    trees_v1 = registry.register("trees", SMALL_ENSEMBLE, "run-1", "Production")
    trees_v2 = registry.register(
        "trees", replace(SMALL_ENSEMBLE, trees=SMALL_ENSEMBLE.trees[::-1]), "run-2"
    )
    linear_v1 = registry.register("linear", linear_model, "run-3")
    assert (trees_v1.version, trees_v2.version, linear_v1.version) == (1, 2, 1)
    assert registry.load("trees") == trees_v2
    assert (
        registry.load("trees", "Production")
        == registry.load("trees", version=1)
        == trees_v1
    )
    assert registry.load_run("run-3") == linear_v1
    assert (
        registry.load_archived(registry.archive("trees", SMALL_ENSEMBLE, START))
        == SMALL_ENSEMBLE
    )


def test_promoting_earlier_version_rolls_back_stage(spark, folder):
    registry = ModelRegistry(spark, folder)
    for run_id in ("old", "new"):
        registry.register("trees", SMALL_ENSEMBLE, run_id)
    registry.promote("trees", "Production")
    assert registry.load("trees", "Production").run_id == "new"
    registry.promote("trees", "Production", version=1)
    assert registry.load("trees", "Production").run_id == "old"


def test_registry_errors_identify_unknown_run_version_or_stage(spark, folder):
    registry = ModelRegistry(spark, folder)
    with pytest.raises(LookupError, match="run-9"):
        registry.load_run("run-9")
    registry.register("trees", SMALL_ENSEMBLE, "run-1")
    with pytest.raises(LookupError, match="'model_version': 2"):
        registry.load("trees", version=2)
    with pytest.raises(ValueError, match="not Live"):
        registry.promote("trees", "Live")


def test_run_log_records_finished_failed_and_killed_runs(spark, folder):
    run_log = RunLog(spark, folder)
    with run_log.start_run("trials", "fine") as run:
        run.params.update(depth=3, threshold=None)
        run.metrics.update(rows=7, roc_auc=None)
    for error in (RuntimeError, KeyboardInterrupt):
        with pytest.raises(error), run_log.start_run("trials", error.__name__):
            raise error
    assert collect_sorted(run_log.runs(), "status", "run_name") == [
        ("FAILED", "RuntimeError"),
        ("FINISHED", "fine"),
        ("KILLED", "KeyboardInterrupt"),
    ]
    assert collect_sorted(
        run_log.entries(), "kind", "entry_key", "text_value", "number_value"
    ) == [
        ("metric", "roc_auc", None, None),
        ("metric", "rows", None, 7.0),
        ("param", "depth", "3", None),
    ]
    assert run_log.param(run.run_id, "depth") == "3"
    with pytest.raises(LookupError, match="threshold"):
        run_log.param(run.run_id, "threshold")
