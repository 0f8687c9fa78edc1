"""SQL equivalents of the policy catalog jobs."""

from rowguard.queries.common_sql import (
    DROP_DDL,
    GRANT_KEY,
    INSTALLABLE_POLICIES,
    LAST_BATCH,
    REFERENCED_TABLES,
    POLICY_COLUMNS,
    TABLE_KEY,
)

_LOGGED_LAST = f"""row_number() OVER (
    PARTITION BY {TABLE_KEY}, policy_name ORDER BY fecha DESC, usuario DESC, condiciones DESC) = 1"""

LIST_POLICIES = """
    SELECT policy_name, usuario, condiciones FROM live_policies
    WHERE proyecto = 'corp-dw' AND dataset = 'people' AND tabla = 'timesheets'
"""

POLICIES_TO_REVOKE = f"""
    SELECT {TABLE_KEY}, policy_name, usuario, {DROP_DDL} AS ddl FROM live_policies SEMI JOIN {REFERENCED_TABLES} USING ({TABLE_KEY})
"""

REVOKE_POLICIES = f"SELECT {POLICY_COLUMNS} FROM live_policies ANTI JOIN {REFERENCED_TABLES} USING ({TABLE_KEY})"

UPSERT_POLICIES = f"""
    SELECT {POLICY_COLUMNS} FROM live_policies ANTI JOIN {INSTALLABLE_POLICIES} USING ({TABLE_KEY}, policy_name)
    UNION ALL FROM {INSTALLABLE_POLICIES}
"""

ROLLBACK_CATALOG = f"""
    WITH target AS (SELECT max(batch_id) FROM policy_audit WHERE batch_id < {LAST_BATCH})
    SELECT {POLICY_COLUMNS} FROM live_policies ANTI JOIN (FROM policy_audit WHERE batch_id >= (FROM target)) USING ({TABLE_KEY})
    UNION ALL (SELECT {POLICY_COLUMNS} FROM policy_audit WHERE batch_id = (FROM target) QUALIFY {_LOGGED_LAST})
"""

REBUILD_CATALOG = f"""
    SELECT {POLICY_COLUMNS}
    FROM (FROM policy_audit QUALIFY batch_id = max(batch_id) OVER (PARTITION BY {TABLE_KEY}))
    SEMI JOIN warehouse_tables USING ({TABLE_KEY})
    QUALIFY {_LOGGED_LAST}
"""

LEFTOVER_POLICIES = f"""
    SELECT {POLICY_COLUMNS}, last_batch_id, last_logged_at
    FROM ({REVOKE_POLICIES})
    LEFT JOIN (
        SELECT {TABLE_KEY}, policy_name, max(batch_id) AS last_batch_id, timezone('UTC', max(fecha)) AS last_logged_at
        FROM policy_audit GROUP BY ALL
    ) USING ({TABLE_KEY}, policy_name)
"""

CATALOG_DRIFT = f"""
    SELECT {TABLE_KEY}, policy_name, usuario,
           CASE WHEN logged IS NULL THEN 'not_logged' WHEN condiciones IS NULL THEN 'not_live'
                ELSE 'altered' END AS drift,
           condiciones AS live_condiciones, list_max(logged) AS logged_condiciones
    FROM live_policies
    FULL JOIN (
        SELECT {GRANT_KEY}, policy_name, list(condiciones) AS logged
        FROM policy_audit WHERE batch_id = {LAST_BATCH} GROUP BY ALL
    ) USING ({GRANT_KEY}, policy_name)
    WHERE list_contains(logged, condiciones) IS NOT TRUE
"""

PROTECTION_COVERAGE = f"""
    SELECT {TABLE_KEY}, coalesce(rules, 0) AS n_rules, coalesce(policies, 0) AS n_policies,
           coalesce(principals, 0) AS n_principals, longest_filter,
           CASE WHEN rules > 0 AND policies > 0 THEN 'managed' WHEN rules > 0 THEN 'pending'
                WHEN policies > 0 THEN 'unmanaged' ELSE 'none' END AS coverage
    FROM warehouse_tables
    LEFT JOIN (SELECT {TABLE_KEY}, count(*) AS rules FROM access_rules GROUP BY ALL) USING ({TABLE_KEY})
    LEFT JOIN (
        SELECT {TABLE_KEY}, count(*) AS policies, count(DISTINCT usuario) AS principals,
               max(length(condiciones))::INT AS longest_filter
        FROM live_policies GROUP BY ALL
    ) USING ({TABLE_KEY})
"""

COLUMN_DEPENDENCIES = rf"""
    WITH names AS (SELECT DISTINCT {TABLE_KEY}, unnest(table_columns).column_name AS column_name FROM warehouse_tables),
    worded AS (
        SELECT {GRANT_KEY}, regexp_extract_all(
            lower(regexp_replace(condiciones, '(?s)''([^''\\]|\\.?)*(''|$)|\.\w+|[^ -~]', ' ', 'g')), '\w+') AS words
        FROM live_policies
    )
    SELECT {TABLE_KEY}, column_name, count(*) FILTER (list_contains(words, lower(column_name))) AS n_policies,
           count(DISTINCT usuario) FILTER (list_contains(words, lower(column_name))) AS n_principals
    FROM names LEFT JOIN worded USING ({TABLE_KEY}) WHERE column_name IS NOT NULL GROUP BY ALL
"""

PRINCIPAL_VARIANTS = r"""
    SELECT usuario, canonical, n_policies, canonical IN (SELECT usuario FROM live_policies) AS canonical_has_policies
    FROM (
        SELECT usuario, regexp_extract(lower(usuario), '(?s)^(?:\s|user:)*(.*?)\s*$', 1) AS bare,
               if(bare LIKE 'group:%', bare, 'user:' || bare) AS canonical, count(*) AS n_policies
        FROM live_policies GROUP BY usuario
    )
    WHERE usuario <> canonical
"""
