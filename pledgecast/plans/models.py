"""Training, tuning, persistence, scoring and analysis of the campaign success model."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    get,
    lit,
    transform,
    unwrap_udt,
)

from pledgecast.functions.scores import sigmoid
from pledgecast.jobs import training as jobs
from pledgecast.jobs.chain import Chain
from pledgecast.models import experiments, small_models, tuning
from pledgecast.models.definition import ModelDefinition
from pledgecast.models.scoring import Model, margins
from pledgecast.models.store import ModelRegistry, ModelStore
from pledgecast.models.training import train
from pledgecast.models.vectors import non_zero_entries, vector_size
from pledgecast.operators import evaluation
from pledgecast.operators.cleaning import fill_categories, fill_numbers
from pledgecast.operators.features import INTERCEPT
from pledgecast.operators.splitting import TEST_SPLIT, labelled
from pledgecast.plans import sql
from pledgecast.plans.exports import export_folder
from pledgecast.plans.features import ASSEMBLE_FEATURES_SQL, FEATURE_SPACE
from pledgecast.schemas import (
    CATEGORICAL_FEATURES,
    KEY,
    LABEL,
    NUMERIC_FEATURES,
    PREPARED_COLUMNS,
)
from pledgecast.sources.scratch import scratch_path
from pledgecast.sources.tables import load, load_tokenizer, table_path

RIDGE_PENALTY = 0.1
PATH_PENALTIES = (0.1, 0.03, 0.01)
PATH_MIX = 0.5
RETRAINING_MIN_DF = 50


def load_base_definition(spark: SparkSession, data_dir: str) -> ModelDefinition:
    """Return the default model definition with the stop words from `data_dir`."""
    return ModelDefinition(load_tokenizer(spark, data_dir))


def saved_model(spark: SparkSession, data_dir: str) -> Model:
    """Load a model from the weights in the `saved_model` table in `data_dir`."""
    return Model(
        load(spark, data_dir, "saved_model"), load_base_definition(spark, data_dir)
    )


def _load_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "prepared_campaigns")


def split_campaigns(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Split the labelled rows of the prepared table into training and test sets."""
    return TEST_SPLIT.apply(labelled(_load_campaigns(spark, data_dir)))


def _load_ridge_definition(spark: SparkSession, data_dir: str) -> ModelDefinition:
    return load_base_definition(spark, data_dir).converged(RIDGE_PENALTY)


def _save_and_reload(spark: SparkSession, model: Model) -> Model:
    path = scratch_path(spark, "model")
    ModelStore(spark, path).save(model)
    return ModelStore(spark, path).load()


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the feature pipeline and unregularized model on the training set, then save and return the weights."""
    train_df, _ = split_campaigns(spark, data_dir)
    return _save_and_reload(
        spark, train(train_df, load_base_definition(spark, data_dir))
    ).weights


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a model, then score every campaign outside the training set."""
    campaigns_df = _load_campaigns(spark, data_dir)
    is_training = col(LABEL).isin(0, 1).eqNullSafe(True) & TEST_SPLIT.is_training()
    model = train(
        campaigns_df.filter(is_training), load_base_definition(spark, data_dir)
    )
    reloaded_model = _save_and_reload(spark, model)
    scored_df = margins(
        campaigns_df.filter(~is_training),
        [KEY, LABEL],
        {"margin": reloaded_model, "margin_before_save": model},
    )
    return reloaded_model.with_predictions(scored_df).select(
        KEY, LABEL, "margin", "probability", "prediction", "margin_before_save"
    )


def model_definition_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test probabilities of models trained from a definition before and after a save/load round trip."""
    train_df, test_df = split_campaigns(spark, data_dir)
    definition = load_base_definition(spark, data_dir)
    path = scratch_path(spark, "definition")
    definition.save(spark, path)
    model = train(train_df, ModelDefinition.load(spark, path))
    scored_df = margins(
        test_df, [KEY, LABEL], {"margin": model, "direct": train(train_df, definition)}
    )
    return model.with_predictions(scored_df).select(
        KEY,
        LABEL,
        "probability",
        sigmoid(col("direct")).alias("direct_probability"),
        "prediction",
    )


def model_load_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all prepared campaigns with the saved model, without retraining."""
    input_path = table_path(data_dir, "prepared_campaigns")
    return jobs.score_table(
        spark, saved_model(spark, data_dir), input_path, scratch_path(spark, "scores")
    )


MODEL_LOAD_SCORE_SQL = sql.scores("prepared_campaigns")


def _export_and_reload(spark: SparkSession, model: Model) -> PipelineModel:
    model_path = scratch_path(spark, "model")
    export_path = scratch_path(spark, "export")
    ModelStore(spark, model_path).save(model)
    jobs.export_saved_model(spark, model_path, export_path)
    return PipelineModel.load(export_path)


def model_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score campaigns with the saved model and a newly trained one, both exported as native Spark ML pipelines.

    The new model's probabilities before export are included for comparison.
    """
    campaigns_df, (train_df, _) = _load_campaigns(spark, data_dir), split_campaigns(
        spark, data_dir
    )
    trained_model = train(train_df, load_base_definition(spark, data_dir))
    saved_scores_df = _export_and_reload(spark, saved_model(spark, data_dir)).transform(
        campaigns_df
    )
    saved_scores_df = saved_scores_df.select(
        *PREPARED_COLUMNS,
        vector_to_array(col("rawPrediction"))[1].alias("saved_margin"),
        col("prediction").cast("int").alias("saved_prediction"),
    )
    combined_scores_df = _export_and_reload(spark, trained_model).transform(
        saved_scores_df
    )
    combined_scores_df = combined_scores_df.withColumns(
        {
            "probability": vector_to_array(col("probability"))[1],
            "prediction": col("prediction").cast("int"),
        }
    )
    return combined_scores_df.join(
        trained_model.score(campaigns_df).selectExpr(
            KEY, "probability AS direct_probability"
        ),
        KEY,
    ).select(
        KEY,
        LABEL,
        "saved_margin",
        "saved_prediction",
        "probability",
        "direct_probability",
        "prediction",
    )


def feature_vector_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a feature table usable by any Spark ML estimator and summarize each campaign's stored vectors."""
    input_path = table_path(data_dir, "prepared_campaigns")
    output_path = scratch_path(spark, "features")
    features_df = jobs.write_feature_table(
        spark, input_path, output_path, load_base_definition(spark, data_dir)
    )
    feature_entries = non_zero_entries("features")

    def sum_array(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, value: acc + value)

    return features_df.select(
        KEY,
        LABEL,
        "split_name",
        vector_size("term_vector").alias("term_size"),
        vector_size("features").alias("vector_size"),
        sum_array(unwrap_udt("term_vector")["values"]).alias("term_sum"),
        *(
            get(non_zero_entries(f"{name}_vector")["slot"], 0).alias(f"{name}_slot")
            for name in CATEGORICAL_FEATURES
        ),
        array_join(feature_entries["slot"].cast("array<string>"), " ").alias("slots"),
        sum_array(
            transform(
                feature_entries, lambda entry: entry["value"] * (entry["slot"] + 1)
            )
        ).alias("weighted_sum"),
    )


FEATURE_VECTOR_TABLE_SQL = f"""
WITH entries AS ({ASSEMBLE_FEATURES_SQL}),
sizes AS (
    SELECT count(*) FILTER (feature LIKE 'term:%')::INTEGER AS term_size, count(*)::INTEGER AS vector_size,
           min(slot) FILTER (feature LIKE 'country:%') AS first_country,
           min(slot) FILTER (feature LIKE 'currency:%') AS first_currency
    FROM {FEATURE_SPACE})
SELECT project_id, final_status, {sql.SPLIT_NAME} AS split_name, term_size, vector_size,
       coalesce(sum(feature_value) FILTER (feature LIKE 'term:%'), 0) AS term_sum,
       min(slot - first_country) FILTER (feature LIKE 'country:%') AS country_slot,
       min(slot - first_currency) FILTER (feature LIKE 'currency:%') AS currency_slot,
       coalesce(string_agg(slot, ' ' ORDER BY slot), '') AS slots,
       coalesce(sum(feature_value * (slot + 1)), 0) AS weighted_sum
FROM sizes, {sql.LABELLED} LEFT JOIN entries USING (project_id)
GROUP BY project_id, final_status, term_size, vector_size"""


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's top three features by absolute contribution to the saved model's score."""
    return saved_model(spark, data_dir).explain(_load_campaigns(spark, data_dir))


EXPLAIN_SCORES_SQL = f"""
SELECT project_id,
       row_number() OVER (PARTITION BY project_id ORDER BY abs(contribution) DESC, feature)::INTEGER AS place,
       feature, contribution
FROM {sql.contributions("prepared_campaigns")}
WHERE contribution != 0
QUALIFY place <= 3"""


def feature_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the saved model's score contributions by feature, since a large weight may rarely apply."""
    return saved_model(spark, data_dir).influence(_load_campaigns(spark, data_dir))


FEATURE_INFLUENCE_SQL = f"""
SELECT feature, count(*) AS n_campaigns, avg(contribution) AS mean_contribution,
       sum(abs(contribution)) AS total_influence
FROM {sql.contributions("prepared_campaigns")}
WHERE contribution != 0
GROUP BY feature"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's confusion matrix on the test set."""
    _, test_df = split_campaigns(spark, data_dir)
    return evaluation.confusion_matrix(
        saved_model(spark, data_dir).score(test_df, [KEY, LABEL])
    )


CONFUSION_MATRIX_SQL = f"""
SELECT final_status, prediction, count(*) AS n_rows
FROM ({sql.scores(sql.TEST_ROWS, key="project_id, final_status")})
GROUP BY ALL"""


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job, saving the tuned model, and return test confusion matrices for base and tuned models."""
    input_path = table_path(data_dir, "prepared_campaigns")
    model_path = scratch_path(spark, "model")
    return jobs.train_and_evaluate(
        spark, input_path, model_path, load_base_definition(spark, data_dir)
    ).confusion


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a retrained model with the saved model on the test set and report which is selected for serving."""
    current_model = saved_model(spark, data_dir)
    registry_path = scratch_path(spark, "registry")
    registry = ModelRegistry(spark, registry_path)
    registry.serve(registry.models.save(current_model))
    definition = replace(current_model.definition, min_df=RETRAINING_MIN_DF)
    return jobs.retrain_and_promote(
        spark, table_path(data_dir, "prepared_campaigns"), registry_path, definition
    )


def export_to_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the restartable pipeline on the CSV export and return a success probability for every record."""
    pipeline = Chain(
        spark,
        export_folder(spark, data_dir),
        scratch_path(spark, "chain"),
        load_base_definition(spark, data_dir),
    )
    pipeline.run()
    return pipeline.scores()


def _tune_model(spark: SparkSession, data_dir: str) -> tuning.Selection:
    train_df, _ = split_campaigns(spark, data_dir)
    return tuning.tune_on_holdout(
        train_df, tuning.default_grid(load_base_definition(spark, data_dir))
    )


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare regularization strengths and elastic-net mixing ratios by RMSE on a validation split."""
    report_df = _tune_model(spark, data_dir).report
    return report_df.select(
        "penalty", "mix", "n_fit", "n_validation", "n_errors", "rmse", "is_best"
    )


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with the best model from `grid_search`, refitted on the full training set."""
    _, test_df = split_campaigns(spark, data_dir)
    return _tune_model(spark, data_dir).best.score(test_df, [KEY, LABEL])


def model_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the saved model with the tuned model in a model store and return the reloaded weights."""
    path = scratch_path(spark, "model")
    for model in (saved_model(spark, data_dir), _tune_model(spark, data_dir).best):
        ModelStore(spark, path).save(model)
    return ModelStore(spark, path).load().weights


def tune_min_df(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare minimum document frequencies by RMSE on a validation split."""
    train_df, _ = split_campaigns(spark, data_dir)
    report_df = tuning.tune_on_holdout(
        train_df, load_base_definition(spark, data_dir).grid(min_df=tuning.MIN_DFS)
    ).report
    return report_df.select(
        "min_df", "n_fit", "n_validation", "n_terms", "rmse", "is_best"
    )


def tune_supplied_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search `min_df` and the elastic-net mixing ratio by AUC, and report the best model's test AUC."""
    input_path = table_path(data_dir, "prepared_campaigns")
    model_path = scratch_path(spark, "model")
    param_grid = {
        "penalty": [max(tuning.PENALTIES)],
        "min_df": tuning.MIN_DFS,
        "mix": tuning.MIXES,
    }
    report_df = jobs.search_grid(
        spark,
        input_path,
        model_path,
        param_grid,
        "auc",
        definition=load_base_definition(spark, data_dir),
    )
    return report_df.select(
        "min_df", "mix", "n_terms", "n_validation", "rmse", "auc", "is_best", "test_auc"
    )


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare elastic-net mixing ratios by AUC using five-fold cross-validation of the full pipeline."""
    train_df, _ = split_campaigns(spark, data_dir)
    candidates = load_base_definition(spark, data_dir).grid(
        penalty=[max(tuning.PENALTIES)], mix=tuning.MIXES
    )
    report_df = tuning.cross_validate(train_df, candidates).report
    return report_df.select("mix", "fold", "n_validation", "auc", "mean_auc", "is_best")


def fit_ridge_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an L2-regularized model to convergence and return reproducible test probabilities."""
    train_df, test_df = split_campaigns(spark, data_dir)
    return (
        train(train_df, _load_ridge_definition(spark, data_dir))
        .score(test_df, [KEY, LABEL])
        .drop("margin")
    )


def elastic_net_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report model size and fit along the elastic-net regularization path as the penalty decreases."""
    train_df, _ = split_campaigns(spark, data_dir)
    definition = load_base_definition(spark, data_dir)
    return experiments.penalty_path(
        train_df,
        [definition.converged(penalty, PATH_MIX) for penalty in PATH_PENALTIES],
    )


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the contribution of text, numeric and categorical features by retraining without each group."""
    return experiments.ablate_feature_groups(
        _load_campaigns(spark, data_dir), _load_ridge_definition(spark, data_dir)
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate test performance at increasing training set sizes."""
    return experiments.learning_curve(
        _load_campaigns(spark, data_dir), _load_ridge_definition(spark, data_dir)
    )


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest, training on completed campaigns and evaluating on the next year's launches."""
    return experiments.backtest_by_year(
        load(spark, data_dir, "raw_campaigns"), _load_ridge_definition(spark, data_dir)
    )


def _load_imputed_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_numbers(labelled(load(spark, data_dir, "prepared_campaigns")))


def fit_numeric_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress success on goal, campaign duration and preparation time, reporting standard errors."""
    return small_models.fit_with_std_errors(
        _load_imputed_campaigns(spark, data_dir), NUMERIC_FEATURES
    )


def fit_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per country on goal and durations, to compare markets of very different sizes."""
    imputed_df = fill_categories(_load_imputed_campaigns(spark, data_dir))
    weight_columns = [INTERCEPT, *(f"weight_{name}" for name in NUMERIC_FEATURES)]
    return small_models.fit_per_group(
        imputed_df, "country", NUMERIC_FEATURES, RIDGE_PENALTY
    ).selectExpr(
        "country",
        "n_rows AS n_campaigns",
        *(f"weights[{index}] AS {name}" for index, name in enumerate(weight_columns)),
    )
