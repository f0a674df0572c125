"""A logistic regression, trained on labelled manifests, that predicts which payments will fail downstream checks."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from bookmill import filesystem
from bookmill.operators.joins import skew_join
from bookmill.schemas import AMOUNT_TYPE, BOOK_MANIFESTS
from bookmill.scratch import materialize, new_scratch_path
from bookmill.sources.manifests import parse_valid_payments
from bookmill.sources.tables import read_table

logger = logging.getLogger(__name__)

# Nulls are imputed as 0. Do not use fault or expected_outcome here: they would leak the label.
_NUMERIC_FEATURES = {
    "log_share_of_cap": "least(greatest(ln(ifnull(amount, 0) + 0.01) - ln(ifnull(cap_value, 0) + 0.01), -4), 1)",
    "over_cap": "amount > cap_value",
    "no_cap": "ifnull(cap_value, 0) = 0",
    "over_mandate": f"amount > try_cast(mandate_max AS {AMOUNT_TYPE})",
    "repeats_e2e": "detail_seq > first_seq_of_e2e",
}
_CATEGORICAL_FEATURES = ["product_code", "cap_type", "mandate_status"]
_NUM_HASH_FEATURES = 256


def build_payment_features(manifests: DataFrame) -> DataFrame:
    """Build features and a label for each well-formed line. The split is by manifest, with about 25% held out."""
    payments = parse_valid_payments(manifests)
    duplicate_refs = (
        payments.filter("e2e_ref IS NOT NULL")
        .groupBy("input_file", "e2e_ref")
        .agg(expr("min(detail_seq) AS first_seq_of_e2e"), expr("count(*) AS uses"))
        .filter("uses > 1")
    )
    return skew_join(payments, duplicate_refs, ["input_file", "e2e_ref"]).selectExpr(
        "input_file",
        "csv_line",
        "sha2(input_file, 256) < '4' AS held_out",
        "expected_outcome != 'PASS' AS failed",
        *_CATEGORICAL_FEATURES,
        *(
            f"ifnull(double({feature}), 0) AS {name}"
            for name, feature in _NUMERIC_FEATURES.items()
        ),
    )


def _get_labelled_split(
    features: DataFrame, held_out: bool
) -> tuple[DataFrame, dict[str, int]]:
    labelled = features.filter(col("held_out") == held_out).filter("failed IS NOT NULL")
    class_counts = (
        labelled.selectExpr(
            "count_if(failed) AS failed", "count_if(NOT failed) AS passed"
        )
        .collect()[0]
        .asDict()
    )
    return labelled.selectExpr("*", "double(failed) AS label"), class_counts


def train_failure_model(features: DataFrame, folder: str) -> None:
    """Fit a model on the training split and save it. If either class is missing, save only the class counts."""
    training, class_counts = _get_labelled_split(features, held_out=False)
    if all(class_counts.values()):
        stages = [
            FeatureHasher(
                inputCols=_CATEGORICAL_FEATURES,
                outputCol="categories",
                numFeatures=_NUM_HASH_FEATURES,
            ),
            VectorAssembler(
                inputCols=[*_NUMERIC_FEATURES, "categories"], outputCol="features"
            ),
            LogisticRegression(regParam=0.01, tol=1e-4),
        ]
        Pipeline(stages=stages).fit(training).save(f"{folder}/pipeline")
    filesystem.write_json(
        features.sparkSession, f"{folder}/training.json", class_counts
    )


def score_payments(features: DataFrame, folder: str) -> DataFrame:
    """Add `risk`, the failure probability predicted by the saved model."""
    class_counts = filesystem.read_json(
        features.sparkSession, f"{folder}/training.json"
    )
    if not all(class_counts.values()):
        return features.withColumn(
            "risk", lit((class_counts["failed"] + 1) / (sum(class_counts.values()) + 2))
        )
    scored = PipelineModel.load(f"{folder}/pipeline").transform(features)
    return scored.select(
        *features.columns, vector_to_array(col("probability"))[1].alias("risk")
    )


def report_quality(scored: DataFrame, folder: str) -> dict:
    """Save, log and return the ROC AUC and class counts of the held-out split."""
    held_out, class_counts = _get_labelled_split(scored, held_out=True)
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(held_out)
        if all(class_counts.values())
        else None
    )
    metrics = {**class_counts, "area_under_roc": auc}
    filesystem.write_json(scored.sparkSession, f"{folder}/held_out.json", metrics)
    logger.info("held-out quality of the failure model: %s", metrics)
    return metrics


def payment_failure_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train on labelled manifests to predict downstream check failures, and score every listed payment."""
    folder = folder or new_scratch_path(spark, "failure-model")
    features = materialize(
        build_payment_features(read_table(spark, data_dir, BOOK_MANIFESTS))
    )
    train_failure_model(features, folder)
    scored = score_payments(features, folder)
    report_quality(scored, folder)
    return scored.select("input_file", "csv_line", "held_out", "failed", "risk")
