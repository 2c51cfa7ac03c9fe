"""Tune the max depth and tree count of each source's boosted model on a holdout set."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, row_number

from riskframe.functions.literals import create_literal_df, double_sql
from riskframe.models.catalog import ENSEMBLE_LEARNER, ENSEMBLE_SOURCES, Source
from riskframe.models.learners import FEATURES_COL, Learner, configure_learner
from riskframe.models.scorer import Scorer
from riskframe.models.source_model import SourceFeatures
from riskframe.operators.auc import auc_by_group
from riskframe.operators.columns import union_all
from riskframe.operators.sampling import with_holdout
from riskframe.session import map_concurrently
from riskframe.sources.reports import read_report, write_report
from riskframe.sources.schemas import APPLICANT_ID, LABEL
from riskframe.sources.tables import TableCatalog
from riskframe.sources.workspace import materialize, resolve_output_folder

_MODEL_SIZE_SCHEMA = "trial int, source string, max_depth int, n_trees int, n_splits bigint, depth_used int"


def _compute_margins_by_tree_count(scorer: Scorer, df: DataFrame) -> DataFrame:
    """Compute each row's cumulative ``margins`` after every tree, concatenated across models.

    Preprocessing runs once for all models. Margins rank rows in the same order as probabilities.
    """
    df = scorer.preparation.transform(df).select(LABEL, "is_holdout", FEATURES_COL)
    accumulator_sql = "(sums, step) -> array_append(sums, element_at(sums, -1) + step)"
    margin_exprs = []
    for name, model in scorer.models.items():
        tree_exprs = []
        for tree_index, (tree, weight) in enumerate(
            zip(model.trees, model.treeWeights)
        ):
            prediction_col = f"{name}_tree_{tree_index}"
            df = (
                tree.setFeaturesCol(FEATURES_COL)
                .setPredictionCol(prediction_col)
                .transform(df)
            )
            tree_exprs.append(f"{double_sql(weight)} * {prediction_col}")
        cumsum_expr = (
            f"aggregate(array({', '.join(tree_exprs)}), array(0D), {accumulator_sql})"
        )
        margin_exprs.append(f"slice({cumsum_expr}, 2, {len(tree_exprs)})")
    return df.selectExpr(
        LABEL, "is_holdout", f"concat({', '.join(margin_exprs)}) AS margins"
    )


def tune_source_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depths: Sequence[int] = (3, 6),
    trees: int = 20,
    rate: float = ENSEMBLE_LEARNER.rate,
    sources: Sequence[Source] = ENSEMBLE_SOURCES,
) -> DataFrame:
    """Return the model size, training AUC and holdout AUC for each source, depth and tree count.

    One fit per source and depth covers all tree counts. ``is_best`` flags each source's highest
    holdout AUC, breaking ties by fewest trees and then lowest depth; see `load_tuned_learners`.
    """
    tables = TableCatalog(spark, data_dir)
    learners = {
        f"depth_{depth}": replace(
            ENSEMBLE_LEARNER, max_depth=depth, trees=trees, rate=rate
        )
        for depth in depths
    }

    def run_trials(source: Source) -> tuple[DataFrame, list[dict]]:
        features = SourceFeatures.build(source, tables, tables["application_train"])
        split_df = with_holdout(features.rows, APPLICANT_ID)
        scorer = Scorer.fit(
            split_df.filter("NOT is_holdout"), features.preparation, learners
        )
        model_sizes = []
        for name, learner in learners.items():
            trial_params = {"source": source.name, "max_depth": learner.max_depth}
            tree_depths, tree_splits = zip(*scorer.tree_sizes(name))
            cumulative_sizes = enumerate(
                zip(accumulate(tree_splits), accumulate(tree_depths, max)), start=1
            )
            model_sizes += (
                trial_params | {"n_trees": n, "n_splits": s, "depth_used": d}
                for n, (s, d) in cumulative_sizes
            )
        return (
            materialize(_compute_margins_by_tree_count(scorer, split_df)),
            model_sizes,
        )

    # The group key is shuffled with every margin, so pack the trial and holdout flag into one int.
    trials, margin_dfs = [], []
    for margins_df, model_sizes in map_concurrently(spark, run_trials, sources):
        exploded_df = margins_df.selectExpr(
            "*", "posexplode(margins) AS (position, margin)"
        )
        group_key_expr = f"2 * ({len(trials)} + position) + int(is_holdout) AS part"
        margin_dfs.append(exploded_df.selectExpr(group_key_expr, "margin", LABEL))
        trials += model_sizes
    split_auc_df = auc_by_group(union_all(margin_dfs), ["part"], "margin", LABEL)
    auc_df = split_auc_df.groupBy(expr("int(part DIV 2) AS trial")).agg(
        expr("max(auc) FILTER (WHERE part % 2 = 0) AS train_auc"),
        expr("max(auc) FILTER (WHERE part % 2 = 1) AS holdout_auc"),
    )
    rank_window = Window.partitionBy("source").orderBy(
        desc("holdout_auc"), "n_trees", "max_depth"
    )
    trial_rows = (trial | {"trial": trial_id} for trial_id, trial in enumerate(trials))
    trials_df = (
        create_literal_df(spark, trial_rows, _MODEL_SIZE_SCHEMA)
        .join(auc_df, "trial", "left")
        .drop("trial")
    )
    ranked_df = materialize(
        trials_df.withColumn("is_best", row_number().over(rank_window) == 1)
    )
    best_params = {
        row.source: {"max_depth": row.max_depth, "trees": row.n_trees, "rate": rate}
        for row in ranked_df.filter("is_best").collect()
    }
    write_report(
        spark, resolve_output_folder(spark, output_dir), "best_settings", best_params
    )
    return ranked_df


def load_tuned_learners(output_dir: str) -> dict[str, Learner]:
    """Load each source's best learner from a tuning report, for ensemble jobs' ``by_source``."""
    best_params = read_report(SparkSession.active(), output_dir, "best_settings")
    return {
        source: configure_learner(ENSEMBLE_LEARNER, params)
        for source, params in best_params.items()
    }
