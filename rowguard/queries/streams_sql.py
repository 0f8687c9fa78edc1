"""SQL queries that reproduce the final output of the streaming jobs."""

from rowguard.queries.common_sql import GRANT_KEY, REQUEST_DECISIONS, LAST_BATCH

AUDIT_STREAM_LATEST = f"""
    SELECT {GRANT_KEY}, min(batch_id) OVER same AS first_batch_id, batch_id AS last_batch_id, condiciones,
           timezone('UTC', fecha) AS fecha, if(batch_id = {LAST_BATCH}, 'VIGENTE', 'DEPRECADO') AS estado
    FROM policy_audit WINDOW same AS (PARTITION BY {GRANT_KEY})
    QUALIFY row_number() OVER (same ORDER BY batch_id DESC, policy_audit.fecha DESC, condiciones DESC) = 1
"""

DENIED_READS_STREAM = f"""
    SELECT usuario, time_bucket(INTERVAL 10 MINUTE, made) AS window_start, count(*) AS n_denied,
           min(made) AS first_at, max(made) AS last_at
    FROM (SELECT *, timezone('UTC', requested_at) AS made FROM {REQUEST_DECISIONS})
    WHERE usuario IS NOT NULL AND NOT granted GROUP BY ALL HAVING count(*) >= 5
"""
