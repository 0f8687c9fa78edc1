"""Jobs that mine grant patterns for periodic access reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.operators import clusters, revocations, roles, similarity
from rowguard.operators.audit import last_batch_ids
from rowguard.queries.company import Company
from rowguard.session import materialize


def access_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group principals into connected components linked by identical policies."""
    return clusters.access_clusters(Company(spark, data_dir)["live_policies"])


def similar_principals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of principals with access to nearly the same tables, as candidates for a shared role."""
    return similarity.find_similar_principals(Company(spark, data_dir)["live_policies"])


def mine_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an inferred role for each principal and write each role's implied tables to a scratch directory."""
    company = Company(spark, data_dir)
    grants = materialize(roles.holdings(company["live_policies"]))
    role_assignments = roles.mine_roles(grants)
    roles.implied_tables(grants, role_assignments).write.parquet(
        company.scratch("role-tables")
    )
    return role_assignments


def predict_revocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each grant's probability of revocation in the latest batch and write the evaluation metrics."""
    company = Company(spark, data_dir)
    predictions = materialize(revocations.predict_revocations(company["policy_audit"]))
    revocations.evaluate_predictions(predictions).write.json(
        company.scratch("revocation-quality")
    )
    return predictions


def suggest_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend tables for each principal, holding out the latest batch, and write a report of holdout recall."""
    company = Company(spark, data_dir)
    audit = company["policy_audit"]
    batch_ids = last_batch_ids(audit, 2)
    test_grants, train_grants = (
        roles.holdings(audit.filter(F.col("batch_id").isin(ids)))
        for ids in (batch_ids[:1], batch_ids[1:])
    )
    train_grants = materialize(train_grants)
    suggestions = materialize(roles.suggest_grants(train_grants))
    roles.suggestion_recall(suggestions, train_grants, test_grants).write.json(
        company.scratch("suggestion-quality")
    )
    return suggestions


def outlier_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score live policies by how much they deviate from those of the principal's peers."""
    company = Company(spark, data_dir)
    return roles.outlier_grants(company["live_policies"], company["policy_audit"])
