"""Jobs that validate, compile and inspect the loaded rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.functions.ddl import create_ddl
from rowguard.operators import catalog, compiler, inspection, validate
from rowguard.queries.company import Company
from rowguard.schemas import GRANT_KEY
from rowguard.session import materialize


def validate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's validation status and write the rules that are not `ok` to a Parquet report."""
    company = Company(spark, data_dir)
    validated = materialize(
        validate.validate_rules(company["access_rules"], company["warehouse_tables"])
    )
    validated.filter(F.col("status") != validate.OK).write.parquet(
        company.scratch("rule-problems")
    )
    return validated.select("rule_no", "status")


def compile_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compile the rules into one row filter per table and principal, with its policy name and hash."""
    return Company(spark, data_dir).policies


def unpivot_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the sheet's dimension and condition columns into one row per pair."""
    return compiler.unpivot_conditions(Company(spark, data_dir)["access_rules"])


def last_rule_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compile policies with the legacy audit log hash, which covers only the last rule."""
    company = Company(spark, data_dir)
    return compiler.compile_legacy_policies(
        company["access_rules"], company["warehouse_tables"]
    )


def last_policy_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate policies by table and name, keeping the last one installed in `written_user` order."""
    return catalog.deduplicate_policies(
        last_rule_hash(spark, data_dir).drop("hash_id"), ["written_user"]
    )


def policy_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find principals whose policy names collide on a table, where all but one would lose their grant."""
    return catalog.name_collisions(Company(spark, data_dir).policies)


def render_create_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CREATE statement for each compiled policy and write the statements out as DDL scripts."""
    company = Company(spark, data_dir)
    statements = materialize(
        company.policies.select(*GRANT_KEY, create_ddl().alias("ddl"))
    )
    statements.select("ddl").write.text(company.scratch("ddl"))
    return statements


def redundant_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rules that are duplicated or syntactically subsumed by another rule for the same table and principal."""
    company = Company(spark, data_dir)
    return inspection.find_redundant_rules(
        company["access_rules"], company["warehouse_tables"]
    )


def equality_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a table of allowed values from simple equality and IN-list rules."""
    company = Company(spark, data_dir)
    return inspection.extract_equality_grants(
        company["access_rules"], company["warehouse_tables"]
    )
