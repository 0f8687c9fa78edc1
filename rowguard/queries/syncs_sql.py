"""SQL equivalents of the sync jobs."""

from rowguard.queries.common_sql import (
    INSTALLABLE_POLICIES,
    REFERENCED_TABLES,
    TABLE_KEY,
)

SYNC_DRY_RUN = f"""
    SELECT {TABLE_KEY}, policy_name,
           CASE WHEN live.usuario IS NULL THEN 'create' WHEN wanted.usuario IS NULL THEN 'drop'
                WHEN live.usuario = wanted.usuario AND live.condiciones = wanted.condiciones THEN 'keep'
                ELSE 'replace' END AS planned_action,
           live.usuario AS old_usuario, live.condiciones AS old_condiciones,
           wanted.usuario AS new_usuario, wanted.condiciones AS new_condiciones
    FROM (FROM live_policies SEMI JOIN {REFERENCED_TABLES} USING ({TABLE_KEY})) live
    FULL JOIN {INSTALLABLE_POLICIES} wanted USING ({TABLE_KEY}, policy_name)
"""
