"""Shared SQL fragments. Timestamps are returned as timezone-naive UTC values."""

TABLE_KEY = "proyecto, dataset, tabla"
GRANT_KEY = f"{TABLE_KEY}, usuario"
POLICY_COLUMNS = f"{GRANT_KEY}, policy_name, condiciones"

RUN_AT = "TIMESTAMP '2025-04-06 00:00:00'"
LAST_BATCH = "(SELECT max(batch_id) FROM policy_audit)"

PRINCIPAL = (
    "CASE WHEN starts_with(usuario, 'user:') THEN usuario ELSE 'user:' || usuario END"
)
POLICY_NAME = (
    f"regexp_replace(concat_ws('_', 'rls', {GRANT_KEY}), '[^a-zA-Z0-9_]', '_', 'g')"
)
POLICY_HASH = "sha256(concat_ws('|', proyecto, dataset, usuario, condiciones))"
QUOTED_TABLE = rf"'`' || replace(replace(concat_ws('.', {TABLE_KEY}), '\', '\\'), '`', '\`') || '`'"
DROP_DDL = rf"""'DROP ROW ACCESS POLICY `' || replace(replace(policy_name, '\', '\\'), '`', '\`') || '` ON '
    || {QUOTED_TABLE} || ';'"""

ATOM_1 = "dimension_1 || ' ' || condicion_1"
ATOM_2 = "dimension_2 || ' ' || condicion_2"
RULE_TEXT = f"'(' || nullif(concat_ws(' AND ', {ATOM_1}, {ATOM_2}), '') || ')'"

REFERENCED_TABLES = f"(SELECT DISTINCT {TABLE_KEY} FROM access_rules WHERE proyecto <> '' AND dataset <> '' AND tabla <> '')"

KEYED_RULES = f"""(
    SELECT * REPLACE ({PRINCIPAL} AS usuario), usuario AS written_user, {RULE_TEXT} AS rule_text,
           list_filter([{ATOM_1}, {ATOM_2}], lambda atom: atom IS NOT NULL) AS atoms
    FROM access_rules SEMI JOIN warehouse_tables USING ({TABLE_KEY})
    WHERE proyecto <> '' AND dataset <> '' AND tabla <> '' AND usuario <> ''
)"""

COMPILED_POLICIES = f"""(
    SELECT {GRANT_KEY}, {POLICY_NAME} AS policy_name, condiciones, {POLICY_HASH} AS hash_id
    FROM (
        SELECT {GRANT_KEY}, string_agg(rule_text, ' OR ' ORDER BY rule_no) AS condiciones
        FROM {KEYED_RULES} WHERE rule_text IS NOT NULL GROUP BY ALL
    )
)"""

INSTALLABLE_POLICIES = f"""(
    SELECT {POLICY_COLUMNS} FROM {COMPILED_POLICIES}
    QUALIFY row_number() OVER (PARTITION BY {TABLE_KEY}, policy_name ORDER BY usuario DESC) = 1
)"""

BATCHES = """(
    SELECT batch_id, min(fecha) AS started, row_number() OVER ids AS place, lag(batch_id) OVER ids AS previous_id,
           lead(batch_id) OVER ids AS next_id, lead(min(fecha)) OVER ids AS next_started
    FROM policy_audit GROUP BY batch_id WINDOW ids AS (ORDER BY batch_id)
)"""

REQUEST_DECISIONS = f"""(
    SELECT request_id, usuario, requested_at, batch_id, found IS NOT NULL AS granted
    FROM (
        SELECT DISTINCT *, (SELECT max(batch_id) FROM {BATCHES} WHERE started <= requested_at) AS batch_id
        FROM read_requests
    )
    LEFT JOIN (SELECT DISTINCT batch_id, {GRANT_KEY}, true AS found FROM policy_audit) USING (batch_id, {GRANT_KEY})
)"""
