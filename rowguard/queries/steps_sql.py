"""SQL equivalents of the individual sync steps."""

from rowguard.queries import common_sql as common
from rowguard.queries.common_sql import (
    ATOM_1,
    ATOM_2,
    GRANT_KEY,
    LAST_BATCH,
    POLICY_COLUMNS,
    TABLE_KEY,
)
from rowguard.queries.log_sql import APPEND_AUDIT, DIFF_BATCHES
from rowguard.queries.rules_sql import UNPIVOT_CONDITIONS

ENSURE_TABLE = f"SELECT {POLICY_COLUMNS} FROM live_policies"

SCAN_RULES = "SELECT * FROM access_rules"

FILTER_COMPLETE_KEYS = f"{SCAN_RULES} WHERE proyecto <> '' AND dataset <> '' AND tabla <> '' AND usuario <> ''"

FILTER_EXISTING_TABLES = f"{SCAN_RULES} SEMI JOIN warehouse_tables USING ({TABLE_KEY})"

NORMALIZE_PRINCIPAL = (
    f"SELECT rule_no, usuario, {common.PRINCIPAL} AS principal FROM access_rules"
)

FILTER_COMPLETE_PAIRS = (
    f"SELECT * EXCLUDE (atom) FROM ({UNPIVOT_CONDITIONS}) WHERE atom IS NOT NULL"
)

RENDER_ATOM = (
    f"SELECT rule_no, {ATOM_1} AS atom_1, {ATOM_2} AS atom_2 FROM access_rules"
)

DROP_EMPTY_RULES = f"{SCAN_RULES} WHERE {common.RULE_TEXT} IS NOT NULL"

AND_CONDITIONS = (
    f"SELECT rule_no, {common.RULE_TEXT} AS rule_text FROM ({DROP_EMPTY_RULES})"
)

SANITIZE_IDENTIFIER = """
    SELECT rule_no, usuario, regexp_replace(usuario, '[^a-zA-Z0-9_]', '_', 'g') AS identifier FROM access_rules
"""

QUALIFIED_NAME = f"SELECT {TABLE_KEY}, concat_ws('.', {TABLE_KEY}) AS qualified_name FROM warehouse_tables"

POLICY_NAME = f"SELECT {TABLE_KEY}, policy_name, {common.POLICY_NAME} AS generated_name FROM live_policies"

POLICY_HASH = f"SELECT {TABLE_KEY}, policy_name, {common.POLICY_HASH} AS hash_id FROM live_policies"

RENDER_DROP_DDL = (
    f"SELECT {TABLE_KEY}, policy_name, {common.DROP_DDL} AS ddl FROM live_policies"
)

RUN_TIMESTAMP = (
    f"SELECT {GRANT_KEY}, {common.RUN_AT} AS fecha FROM {common.COMPILED_POLICIES}"
)

NEXT_BATCH_ID = f"SELECT 1 + coalesce({LAST_BATCH}, 0) AS batch_id"

AUDIT_RECORDS = APPEND_AUDIT

BATCH_PAIR = (
    f"SELECT {LAST_BATCH} AS current_batch_id, {LAST_BATCH} - 1 AS previous_batch_id"
)

BATCH_SNAPSHOT = (
    f"SELECT hash_id, {POLICY_COLUMNS} FROM policy_audit WHERE batch_id = {LAST_BATCH}"
)

SUPERSEDED_ROWS = f"SELECT * REPLACE (timezone('UTC', fecha) AS fecha) FROM policy_audit WHERE batch_id < {LAST_BATCH}"

CLASSIFY_CHANGE = f"SELECT hash_id, tabla, estado FROM ({DIFF_BATCHES})"

COALESCE_SIDES = f"SELECT hash_id, {POLICY_COLUMNS} FROM ({DIFF_BATCHES})"

REPLACE_CHANGES = DIFF_BATCHES
