"""Predict grant revocations from past batches."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowguard.operators.history import find_consecutive_batch_ranges
from rowguard.operators.joins import lookup_join
from rowguard.operators.timeline import Timeline
from rowguard.schemas import GRANT_KEY, TABLE_KEY
from rowguard.session import materialize, materialize_with_total, scratch_folder

_FEATURES = ["domain", "age", "n_tables", "n_holders"]
_DOMAIN_BUCKETS = 256
_MAX_LOG2_BUCKET = 7
_NUM_HASHED_FEATURES = 4096


def predict_revocations(audit: DataFrame) -> DataFrame:
    """Return each grant in the second-to-last batch with its revocation probability (`score`) and `revoked` label.

    The latest batch is used only for `revoked`. A logistic regression is trained on the transitions between earlier
    batches, using the user's email domain, the grant's age, and the grant counts of its principal and its table.
    """
    timeline = Timeline.of(audit)
    test_position = len(timeline) - 2
    examples = materialize(
        _build_labeled_examples(audit, timeline).filter(
            F.col("position") <= test_position
        )
    )
    test_df = examples.filter(F.col("position") == test_position)
    return _with_score(
        test_df, examples.filter(F.col("position") < test_position)
    ).select(*GRANT_KEY, "revoked", "score")


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the grant count, the revoked count and the area under the ROC curve (`auc`)."""
    labeled = predictions.select(
        F.col("revoked").cast("double").alias("label"), "score"
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
        labeled
    )
    n_grants = F.count("*")
    n_revoked = F.count_if("revoked")
    has_auc = (n_revoked > 0) & (n_revoked < n_grants)
    return predictions.agg(
        n_grants.alias("n_grants"),
        n_revoked.alias("n_revoked"),
        F.when(has_auc, auc).alias("auc"),
    )


def _log2_bucket(count: Column) -> Column:
    return F.least(F.floor(F.log2(count)), F.lit(_MAX_LOG2_BUCKET))


def _build_labeled_examples(audit: DataFrame, timeline: Timeline) -> DataFrame:
    """Build one example per batch and grant.

    Features use only that batch and earlier ones; the `revoked` label comes from the next batch.
    """
    position = F.col("position")
    first_position = F.col("first")
    batch_ranges = materialize(
        find_consecutive_batch_ranges(audit, timeline, GRANT_KEY)
    )
    examples = grants = batch_ranges.withColumn(
        "position", F.explode(F.sequence(first_position, "last"))
    )
    for feature, keys in (
        ("n_tables", ["position", "usuario"]),
        ("n_holders", ["position", *TABLE_KEY]),
    ):
        examples = lookup_join(
            examples,
            grants.groupBy(*keys).agg(_log2_bucket(F.count("*")).alias(feature)),
            keys,
        )
    domain = F.lower(F.trim(F.substring_index("usuario", "@", -1)))
    return examples.withColumns(
        {
            "domain": F.pmod(F.xxhash64(domain), F.lit(_DOMAIN_BUCKETS)),
            # The age is unknown for a grant that has been present since the log's first batch.
            "age": F.when(first_position == 0, -1).otherwise(
                _log2_bucket(position - first_position + 1)
            ),
            "revoked": position == F.col("last"),
        }
    )


def _with_score(df: DataFrame, train_df: DataFrame) -> DataFrame:
    # Every feature has bounded cardinality, so any log aggregates to under 300,000 weighted rows. Training on
    # them in a fixed order makes the model deterministic.
    counts = train_df.groupBy(
        *_FEATURES, F.col("revoked").cast("double").alias("label")
    ).agg(F.count("*").alias("weight"))
    counts, n_revoked = materialize_with_total(
        counts.repartition(1).sortWithinPartitions(counts.columns), F.col("label")
    )
    if not n_revoked:
        return df.withColumn("score", F.lit(0.0))
    hasher = FeatureHasher(
        inputCols=_FEATURES,
        categoricalCols=_FEATURES,
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=1e-4, standardization=False, maxIter=25, tol=1e-4
    )
    # Save and reload: a newly fitted model references the session, which is not serializable after an observation.
    model_path = scratch_folder(df.sparkSession, "model")
    estimator.fit(hasher.transform(counts)).write().session(df.sparkSession).save(
        model_path
    )
    scored = (
        LogisticRegressionModel.read()
        .session(df.sparkSession)
        .load(model_path)
        .transform(hasher.transform(df))
    )
    return scored.withColumn("score", vector_to_array("probability")[1])
