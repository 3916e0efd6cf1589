"""Jobs that train, apply and evaluate the load model on the reading history.

Held-out rows are those whose ``reading_id`` is a multiple of 5: a split that every
run and every partitioning agrees on, and that keeps repeated rows on one side.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import __version__
from meterflow.operators import model as lm
from meterflow.operators.cleaning import drop_unlabelled
from meterflow.plans.history_jobs import history
from meterflow.schema import FEATURES, LABEL, table_path
from meterflow.sources.history import write_parquet
from meterflow.workspace import checkpoint_root, fingerprint, mark_done, path_exists, work_dir

log = logging.getLogger(__name__)


def _is_test() -> F.Column:
    return F.pmod(F.col("reading_id"), F.lit(5)) == 0


def resolve_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label column (position 0) and the feature columns (1, 2, …) for training."""
    label, features = lm.resolve_target(history(spark, data_dir, declared=False))
    rows = [("label", 0, label)] + [("feature", i + 1, c) for i, c in enumerate(features)]
    return spark.createDataFrame(rows, "role string, position int, column_name string")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14 features of each complete reading packed into one ordered vector."""
    df = history(spark, data_dir).select("reading_id", *FEATURES)
    packed = lm.assemble_features(df, FEATURES, output="_vec", invalid="skip")
    return packed.select("reading_id", vector_to_array("_vec").alias("features"))


ASSEMBLE_FEATURES_SQL = (
    "SELECT reading_id, ["
    + ", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURES)
    + "] AS features FROM grid_history WHERE "
    + " AND ".join(f"{c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))" for c in FEATURES)
)


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each history row marked train (about 80%) or test (about 20%), seed 42."""
    df = history(spark, data_dir)
    return lm.split_train_test(df, (0.8, 0.2), seed=42).select("reading_id", "is_test")


def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return lm.usable_rows(history(spark, data_dir), FEATURES, LABEL)


def fitted_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """Ridge on uncleaned features of the usable training rows."""
    train = _usable(spark, data_dir).where(~_is_test())
    return lm.fit_load_model(train, FEATURES, LABEL, reg_param=0.1, max_iter=100)


def fit_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ridge model's intercept and one coefficient per feature."""
    return spark.createDataFrame(lm.coefficients(fitted_model(spark, data_dir)), "term string, coefficient double")


def _test_predictions(model: PipelineModel, spark: SparkSession, data_dir: str) -> DataFrame:
    test = _usable(spark, data_dir).where(_is_test())
    return lm.predict_load(test, model).select("reading_id", LABEL, lm.PREDICTION)


def predict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted load of every held-out usable row."""
    return _test_predictions(fitted_model(spark, data_dir), spark, data_dir)


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and R² of the ridge model on the held-out rows."""
    return lm.evaluate_model(predict_load(spark, data_dir), LABEL)


def backtest_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the load model in each month after training on all earlier readings."""
    return lm.backtest(history(spark, data_dir), FEATURES, LABEL)


def model_roundtrip(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Held-out predictions of the ridge model after saving and loading it again."""
    model_dir = model_dir or work_dir(spark, "load_model")
    lm.save_model(fitted_model(spark, data_dir), model_dir)
    loaded = lm.load_model(model_dir, FEATURES)
    return _test_predictions(loaded, spark, data_dir)


def train_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, overwrite: bool = False
) -> tuple[PipelineModel, DataFrame, str]:
    """Fit the scoring model: split, clean on training rows, fit ridge, save.

    Rows without a label are dropped; held-out rows are ``reading_id`` multiples of
    5. Cleaning statistics come from training features only and are saved inside the
    model, so the model scores raw readings and predicts in kW. Writes the cleaned
    training table (``training``) and the model (``model``) under ``out_dir``.
    Returns the model, the labelled rows with an ``is_test`` mark, and the model path.
    """
    out_dir = out_dir or work_dir(spark, "train_load_model")
    labelled = drop_unlabelled(history(spark, data_dir), LABEL).withColumn("is_test", _is_test())
    train = labelled.where(~F.col("is_test"))
    model = lm.fit_load_model(train, FEATURES, LABEL, reg_param=0.1, max_iter=100, clean=True)
    cleaner = model.stages[0]
    cleaned_train = cleaner.transform(train.withColumns({c: F.col(c).cast("double") for c in FEATURES}))
    write_parquet(
        cleaned_train.select("reading_id", "meter_id", "ts", *[F.col(f"{c}_clean").alias(c) for c in FEATURES], LABEL),
        f"{out_dir}/training",
        replace=overwrite,
    )
    lm.save_model(model, f"{out_dir}/model", overwrite=overwrite)
    return model, labelled, f"{out_dir}/model"


def train_load_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train and save the scoring model; report train/test sizes, RMSE and R² in kW.

    The model is also registered for this history (see :func:`registered_model`)
    when none is, so the scoring jobs use it instead of training again.
    """
    model, labelled, _ = train_model(spark, data_dir, out_dir)
    register_model(spark, data_dir, model)
    scored = lm.predict_load(labelled, model)
    test = F.col("is_test")
    err2 = F.pow(F.col(LABEL) - F.col(lm.PREDICTION), 2)
    mse = F.avg(F.when(test, err2))
    var = F.var_pop(F.when(test, F.col(LABEL)))
    result = scored.agg(
        F.count(F.when(~test, 1)).alias("train_rows"),
        F.count(F.when(test, 1)).alias("test_rows"),
        F.sqrt(mse).alias("rmse"),
        F.when(var > 0, 1 - mse / var).alias("r2"),
    )
    row = result.first()
    log.info("load model: rmse %s, r2 %s", row["rmse"], row["r2"])
    return scored.sparkSession.createDataFrame([row], result.schema)



# Training settings that define a registered model, besides the history it saw.
REGISTRY_SETTINGS = f"meterflow {__version__}; ridge 0.1; features {','.join(FEATURES)}; label {LABEL}"


def _registry_folder(spark: SparkSession, data_dir: str) -> str:
    data = fingerprint(spark, table_path(data_dir, "grid_history"))
    settings = hashlib.sha1(REGISTRY_SETTINGS.encode()).hexdigest()[:8]
    return f"{checkpoint_root(spark)}/model-registry/{data}-{settings}"


def register_model(spark: SparkSession, data_dir: str, model: PipelineModel) -> None:
    """Register a scoring model trained on the history in ``data_dir``, unless one is."""
    folder = _registry_folder(spark, data_dir)
    if not path_exists(spark, f"{folder}/_REGISTERED"):
        lm.save_model(model, f"{folder}/model", overwrite=True)
        mark_done(spark, folder)


def registered_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The scoring model for the history in ``data_dir``, trained once and reused.

    Models live in a registry under the checkpoint folder, keyed by the history
    table's fingerprint (path, size, file count, last change) and by the training
    settings and library version. A registered model is
    loaded (checking its feature names); otherwise one is trained as by
    :func:`train_load_model`, saved and registered. Rewriting the history changes the
    key, so a stale model is never used.
    """
    folder = _registry_folder(spark, data_dir)
    if path_exists(spark, f"{folder}/_REGISTERED"):
        return lm.load_model(f"{folder}/model", FEATURES)
    _, _, model_path = train_model(spark, data_dir, folder, overwrite=True)
    mark_done(spark, folder)
    return lm.load_model(model_path, FEATURES)


RESOLVE_TARGET_SQL = """
WITH cols AS (SELECT column_name, ordinal_position, data_type FROM information_schema.columns
              WHERE table_name = 'grid_history'),
label AS (SELECT coalesce(
            (SELECT column_name FROM cols
             WHERE column_name IN ('target', 'Global_active_power', 'global_active_power', 'consumption', 'load')
             ORDER BY list_position(['target', 'Global_active_power', 'global_active_power', 'consumption', 'load'],
                                    column_name) LIMIT 1),
            (SELECT column_name FROM cols ORDER BY ordinal_position DESC LIMIT 1)) AS name)
SELECT 'label' AS role, 0 AS position, name AS column_name FROM label
UNION ALL
SELECT 'feature', CAST(row_number() OVER (ORDER BY ordinal_position) AS INTEGER), column_name FROM cols
WHERE data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'HUGEINT', 'FLOAT', 'DOUBLE')
  AND column_name NOT IN ('reading_id', 'meter_id') AND column_name <> (SELECT name FROM label)
"""
