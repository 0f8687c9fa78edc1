"""Run SQL queries against views that enforce row-level security for a principal."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rowguard.operators.enforce import secure_read
from rowguard.schemas import TableName
from rowguard.session import configure, empty_frame

Loader = Callable[[SparkSession], DataFrame]

# Query plan leaf nodes that read no stored data, and nodes that can execute arbitrary code.
_ALLOWED_LEAF_NODES = {
    "OneRowRelation",
    "LocalRelation",
    "ResolvedInlineTable",
    "Range",
    "CTERelationRef",
    "UnionLoopRef",
}
_CODE_EXECUTION_NODES = {
    "CallMethodViaReflection",
    "TryReflect",
    "ScriptTransformation",
}


class StatementRejectedError(ValueError):
    """Raised when a statement is not a valid query or accesses anything other than the registered tables."""


@dataclass(frozen=True)
class Registry:
    """The tables that principals may query, keyed by view name.

    Each table has a loader that reads it in a given session. `protected` entries also include their catalog name.
    `public` tables are unfiltered for all principals and can be used as lookup tables in row filters.
    """

    protected: Mapping[str, tuple[TableName, Loader]]
    public: Mapping[str, Loader] = field(default_factory=dict)


class PrincipalSession:
    """An isolated Spark session that exposes each registered table as a view of the rows one principal may read."""

    def __init__(self, registry: Registry, catalog: DataFrame, principal: str):
        self.spark = configure(catalog.sparkSession.newSession())
        self._names = [*registry.public, *registry.protected]
        for name, loader in registry.public.items():
            loader(self.spark).createTempView(name)
        views = {
            name: secure_read(loader(self.spark), catalog, table, principal)
            for name, (table, loader) in registry.protected.items()
        }
        for name, df in views.items():
            df.createTempView(name)

    def sql(self, statement: str) -> DataFrame:
        """Validate and run a query, raising StatementRejectedError if it is not allowed.

        The query is first analyzed in a separate session where the registered tables are empty placeholder views.
        Any stored data in that plan must come from an unregistered source: a catalog table, a path, or a global view.
        """
        statement = statement.rstrip("; \t\r\n")
        validation_session = configure(self.spark.newSession())
        validation_session.conf.set("spark.sql.runSQLOnFiles", "false")
        for name in self._names:
            empty_frame(
                validation_session, self.spark.table(name).schema
            ).createTempView(name)
        try:
            # `sql` executes commands eagerly, so check first with `parseQuery`, which accepts only queries.
            validation_session._jsparkSession.sessionState().sqlParser().parseQuery(
                statement
            )
            plan = json.loads(
                validation_session.sql(statement)
                ._jdf.queryExecution()
                .analyzed()
                .toJSON()
            )
        except AnalysisException as error:
            raise StatementRejectedError(error.getMessage()) from error
        if violations := sorted(set(_find_plan_violations(plan, is_plan=True))):
            raise StatementRejectedError(
                f"only {', '.join(self._names)} may be read; found {', '.join(violations)}"
            )
        return self.spark.sql(statement)


def _find_plan_violations(node: object, is_plan: bool) -> Iterator[str]:
    """Traverse a JSON query plan, including subqueries, and yield a description of each disallowed node."""
    if isinstance(node, list):
        for item in node:
            yield from _find_plan_violations(item, is_plan)
    elif isinstance(node, dict):
        node_type = str(node.get("class")).rpartition(".")[2]
        if node_type in _CODE_EXECUTION_NODES or (
            is_plan
            and node.get("num-children") == 0
            and node_type not in _ALLOWED_LEAF_NODES
        ):
            yield node_type
        if is_plan and node_type == "View" and "database" in node["desc"]["identifier"]:
            yield "a view from outside the session"
        for key, value in node.items():
            yield from _find_plan_violations(value, is_plan=key == "plan")
