"""Validate rules and assign each a status before any policy changes."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rowguard.functions.arrays import bind
from rowguard.functions.clauses import SLOT, VERBATIM
from rowguard.functions.filter_text import mask_literals
from rowguard.functions.hashing import row_digest
from rowguard.functions.rule_text import (
    all_non_empty,
    condition_pairs,
    render_atom,
    rule_atoms,
)
from rowguard.operators.compiler import (
    filter_complete_keys,
    filter_existing_tables,
    with_rule_text,
)
from rowguard.operators.filter_index import split_clauses
from rowguard.operators.joins import lookup_join
from rowguard.operators.predicates import are_predicates
from rowguard.schemas import GRANT_KEY, POLICY_KEY, TABLE_KEY, TableName
from rowguard.session import materialize, repartition_if_small

OK = "ok"
HALF_PAIR = "half_pair"
INVALID_PREDICATE = "invalid_predicate"

# Cloud warehouse type names mapped to their Spark equivalents.
TYPE_NAMES = {
    "INT64": "BIGINT",
    "FLOAT64": "DOUBLE",
    "BIGNUMERIC": "DECIMAL(38,9)",
    "BOOL": "BOOLEAN",
    "BYTES": "BINARY",
    "DATETIME": "TIMESTAMP_NTZ",
    "TEXT": "STRING",
    "VARCHAR": "STRING",
}
# Words that SQL may parse as keywords, even if a column has the same name.
_KEYWORDS = (
    "and between case current_date current_time current_timestamp current_user exists false from in interval is like "
    "not null or select session_user table true user values with"
).split()
_FORMS_PER_STEP = 5_000


def validate_rules(rules: DataFrame, tables: DataFrame) -> DataFrame:
    """Add a `status` column with the first of these values that applies.

    * `missing_key`: the table or the user is null or empty. The rule is skipped.
    * `unknown_table`: `tables` does not list the table. The rule is skipped.
    * `no_conditions`: no condition pair has both cells. The rule is skipped.
    * `invalid_predicate`: an atom is not a boolean expression over the table's columns. This blocks a sync.
    * `half_pair`: a condition pair has only one cell. The pair is ignored, so the rule may grant more than intended.
    * `ok`
    """
    pairs = condition_pairs(rules.columns)
    atoms = filter_complete_keys(rules).select(
        *TABLE_KEY, F.explode(rule_atoms(rules.columns)).alias("atom")
    )
    invalid_atoms = find_invalid_atoms(atoms, tables)
    known_tables = tables.select(*TABLE_KEY, F.lit(True).alias("_known"))
    checked = lookup_join(rules, known_tables, TABLE_KEY, "left").withColumn(
        "_invalid", F.lit(False)
    )
    for pair in pairs:
        checked = (
            lookup_join(
                checked.withColumn("atom", render_atom(*pair)),
                invalid_atoms,
                [*TABLE_KEY, "atom"],
                "left",
            )
            .withColumn("_invalid", F.col("_invalid") | F.col("form").isNotNull())
            .drop("atom", "form")
        )
    non_null_counts = F.array(
        *(
            left.isNotNull().cast("int") + right.isNotNull().cast("int")
            for left, right in pairs
        )
    )
    status = (
        F.when(~all_non_empty(GRANT_KEY), "missing_key")
        .when(F.col("_known").isNull(), "unknown_table")
        .when(~F.array_contains(non_null_counts, 2), "no_conditions")
        .when(F.col("_invalid"), INVALID_PREDICATE)
        .when(F.array_contains(non_null_counts, 1), HALF_PAIR)
        .otherwise(OK)
    )
    return checked.select(*rules.columns, status.alias("status"))


def get_valid_rules(rules: DataFrame, tables: DataFrame, table: TableName) -> DataFrame:
    """Return the valid rules for one table as `rule_no, usuario, atoms, rule_text, half_pair`."""
    checked = validate_rules(
        rules.filter(table.matches()), tables.filter(table.matches())
    )
    return with_rule_text(checked.filter(F.col("status").isin(OK, HALF_PAIR))).select(
        "rule_no",
        "usuario",
        "atoms",
        "rule_text",
        (F.col("status") == HALF_PAIR).alias("half_pair"),
    )


def validate_policies(catalog: DataFrame, tables: DataFrame) -> DataFrame:
    """Compute `is_valid` per active policy on a listed table. A manual edit or dropped column can invalidate one."""
    keys = [*TABLE_KEY, "condiciones"]
    checked = lookup_join(
        filter_existing_tables(catalog, tables),
        find_invalid_filters(catalog, tables),
        keys,
        "left",
    )
    return checked.select(
        *POLICY_KEY,
        "usuario",
        F.col("faulty_part").isNull().alias("is_valid"),
        "faulty_part",
    )


def find_invalid_filters(policies: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the distinct invalid `condiciones` per listed table, each with a `faulty_part`. These grant no rows."""
    pred = F.col("test")
    literals = F.when(
        pred.kind != "",
        F.concat(F.lit("("), F.array_join(pred.literals, ", "), F.lit(")")),
    )
    segments = F.zip_with(
        F.split(pred.operand, SLOT),
        pred.literals,
        lambda part, value: F.concat_ws("", part, value),
    )
    atom = F.when(
        (pred.op == VERBATIM) & (pred.kind != ""), F.array_join(segments, "")
    ).otherwise(F.concat_ws(" ", pred.operand, F.nullif(pred.op, F.lit("")), literals))
    filters = repartition_if_small(
        policies.select(*TABLE_KEY, "condiciones").distinct()
    )
    filters = filters.withColumn("digest", row_digest("condiciones"))
    predicates = filters.withColumn(
        "test", F.explode(F.flatten(split_clauses("condiciones")))
    )
    atoms = materialize(predicates.select(*TABLE_KEY, "digest", atom.alias("atom")))
    invalid = lookup_join(
        atoms,
        find_invalid_atoms(atoms.drop("digest"), tables),
        [*TABLE_KEY, "atom"],
        "left_semi",
    )
    first_invalid = invalid.groupBy(*TABLE_KEY, "digest").agg(
        F.min("atom").alias("faulty_part")
    )
    return filters.join(first_invalid, [*TABLE_KEY, "digest"]).drop("digest")


def find_invalid_atoms(atoms: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the distinct (table, `atom`) rows on listed tables that Spark's analyzer rejects.

    The analyzer does not run on executors, so they first normalize the atoms to *forms*: the text with literals masked,
    plus the types of the referenced columns. The number of forms does not scale with rules, users or tables, and only
    one example per form is analyzed.
    """
    spark = atoms.sparkSession
    normalized = materialize(
        _with_normalized_form(
            lookup_join(repartition_if_small(atoms.distinct()), tables, TABLE_KEY)
        )
    )
    examples = normalized.groupBy("form").agg(
        F.min(F.struct("atom", "columns")).alias("example")
    )
    invalid_forms = list(_find_invalid_forms(spark, examples.toLocalIterator()))
    invalid_df = spark.createDataFrame(
        pa.table({"form": pa.array(invalid_forms, pa.string())})
    )
    return lookup_join(
        normalized.drop("columns"),
        invalid_df,
        ["form"],
        "left_semi",
        sum(map(len, invalid_forms)),
    )


def _with_normalized_form(atoms: DataFrame) -> DataFrame:
    """Add the `columns` that each atom may reference, and its normalized `form`."""
    atom = F.col("atom")
    masked = F.col("blanked")
    columns = F.col("columns")

    def normalize_column(column: Column) -> Column:
        return F.struct(
            F.lower(column.column_name).alias("name"), column.data_type.alias("type")
        )

    def find_referenced_columns(tokens: Column) -> Column:
        def is_referenced(column: Column) -> Column:
            return F.coalesce(
                F.array_contains(tokens, column["name"]),
                F.lower(atom).contains(column["name"]),
            )

        return F.array_distinct(
            F.filter(F.transform("table_columns", normalize_column), is_referenced)
        )

    # If an atom references a single column, and only in comparisons, the column's type matters but its name does not.
    column_name = F.get(columns, 0)["name"]
    operand_regex = F.concat(
        F.lit(r"(?<![\w.])"),
        column_name,
        F.lit(r"(?=[=<>!]| (?:not|in|is|like|between)\b)"),
    )
    anonymized = F.regexp_replace(masked, operand_regex, F.lit("\t"))
    can_ignore_name = (
        masked.isNotNull()
        & (F.size(columns) == 1)
        & column_name.rlike("^[a-z_]")
        & ~column_name.isin(_KEYWORDS)
        & ~masked.rlike(r"(?i)\b(?:select|from|table|values)\b")
        & ~F.array_contains(F.split(F.lower(anonymized), r"\W+"), column_name)
    )
    form = F.when(
        can_ignore_name, row_digest(anonymized.alias("anonymous"), columns["type"])
    ).otherwise(
        row_digest(masked, F.when(masked.isNull(), atom), F.sort_array(columns))
    )
    return (
        atoms.withColumn("blanked", mask_literals(atom))
        .withColumn(
            "columns", bind(F.split(F.lower(masked), r"\W+"), find_referenced_columns)
        )
        .select(*TABLE_KEY, atom, columns, form.alias("form"))
    )


def _find_invalid_forms(spark: SparkSession, examples: Iterator[Row]) -> Iterator[str]:
    while chunk := list(islice(examples, _FORMS_PER_STEP)):
        dfs = {
            columns: _build_validation_frame(spark, columns)
            for columns in {tuple(row.example.columns) for row in chunk}
        }
        results = are_predicates(
            [(dfs[tuple(row.example.columns)], row.example.atom) for row in chunk]
        )
        yield from (row.form for row, is_valid in zip(chunk, results) if not is_valid)


def _build_validation_frame(spark: SparkSession, columns: tuple[Row, ...]) -> DataFrame:
    """Build a DataFrame with the given columns, omitting those with unsupported types so no filter can use them."""
    fields = {}
    for name, type_name in columns:
        try:
            fields.setdefault(
                name, F.lit(None).cast(spark_type_name(type_name or "")).alias(name)
            )
        except AnalysisException:
            continue
    return spark.sql("SELECT 1").select(*fields.values())


def spark_type_name(type_name: str) -> str:
    """Convert a warehouse type name to its Spark equivalent, including types nested in structs and arrays."""
    return re.sub(
        r"`[^`]*`|\w+(?=\s*(?:[,>]|$))",
        lambda match: TYPE_NAMES.get(match[0].upper(), match[0]),
        type_name,
    )
