"""SQL equivalents of the audit log jobs."""

from rowguard.queries.common_sql import (
    BATCHES,
    COMPILED_POLICIES,
    GRANT_KEY,
    REQUEST_DECISIONS,
    LAST_BATCH,
    POLICY_COLUMNS,
    POLICY_HASH,
    RUN_AT,
    TABLE_KEY,
)

APPEND_AUDIT = f"""
    SELECT {POLICY_COLUMNS}, {RUN_AT} AS fecha, coalesce({LAST_BATCH}, 0) + 1 AS batch_id, hash_id, 'VIGENTE' AS estado
    FROM {COMPILED_POLICIES}
"""

DIFF_BATCHES = f"""
    SELECT latest AS batch_id, hash_id,
           CASE WHEN min(logged_in) OVER same = latest THEN 'NUEVA'
                WHEN max(logged_in) OVER same = latest THEN 'EXISTENTE' ELSE 'ELIMINADA' END AS estado,
           {RUN_AT} AS fecha, {POLICY_COLUMNS}
    FROM (SELECT {POLICY_COLUMNS}, hash_id, batch_id AS logged_in, {LAST_BATCH} AS latest FROM policy_audit)
    WHERE logged_in >= latest - 1
    WINDOW same AS (PARTITION BY hash_id, tabla)
    QUALIFY row_number() OVER (same ORDER BY logged_in DESC, {POLICY_COLUMNS}) = 1
"""

DIFF_BATCHES_BY_HASH = f"""
    WITH newer AS (FROM policy_audit WHERE batch_id = {LAST_BATCH}),
    older AS (FROM policy_audit WHERE batch_id = {LAST_BATCH} - 1)
    SELECT {LAST_BATCH} AS batch_id, hash_id, word AS estado, {RUN_AT} AS fecha, {POLICY_COLUMNS}
    FROM (
        SELECT newer.*, 'EXISTENTE' AS word FROM newer JOIN older USING (hash_id)
        UNION ALL SELECT *, 'NUEVA' FROM newer ANTI JOIN older USING (hash_id)
        UNION ALL SELECT *, 'ELIMINADA' FROM older ANTI JOIN newer USING (hash_id)
    )
"""

DEPRECATE_AUDIT = f"""
    SELECT {POLICY_COLUMNS}, timezone('UTC', fecha) AS fecha, batch_id, hash_id,
           if(batch_id < {LAST_BATCH}, 'DEPRECADO', estado) AS estado
    FROM policy_audit
"""

BATCH_LEDGER = f"""
    SELECT batch_id, timezone('UTC', min(fecha)) AS started_at, timezone('UTC', max(fecha)) AS finished_at,
           count(*) AS n_rows, count(*) - count(DISTINCT ({POLICY_COLUMNS}, fecha, hash_id, estado)) AS n_repeats,
           count(DISTINCT ({TABLE_KEY})) AS n_tables, count(DISTINCT usuario) AS n_principals,
           lag(batch_id) OVER (ORDER BY batch_id) AS previous_batch_id,
           coalesce(min(min(fecha)) OVER (ORDER BY batch_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
                    < max(fecha), false) AS overlaps_later
    FROM policy_audit GROUP BY batch_id
"""

POLICY_EDITS = f"""
    WITH states AS (
        SELECT batch_id, previous_id, {GRANT_KEY}, string_agg(DISTINCT condiciones, ' OR ' ORDER BY condiciones) AS text,
               list(DISTINCT hash_id ORDER BY hash_id) AS hashes
        FROM policy_audit JOIN {BATCHES} USING (batch_id) GROUP BY ALL
    )
    SELECT newer.batch_id, {GRANT_KEY}, older.text AS condiciones_before, newer.text AS condiciones_after,
           older.hashes = newer.hashes AS hash_missed
    FROM states newer JOIN states older USING ({GRANT_KEY})
    WHERE older.batch_id = newer.previous_id AND older.text <> newer.text
"""

_DISTINCT_BATCH_POLICIES = f"""(
    FROM (SELECT DISTINCT batch_id, {GRANT_KEY}, condiciones FROM policy_audit) JOIN {BATCHES} USING (batch_id)
)"""

CHANGE_HISTORY = f"""
    SELECT batch_id, proyecto, count(*) FILTER (was_there IS NULL) AS n_new,
           count(*) FILTER (is_there IS NULL) AS n_removed, count(*) FILTER (was_there AND is_there) AS n_unchanged
    FROM (SELECT batch_id, {GRANT_KEY}, condiciones, true AS is_there FROM {_DISTINCT_BATCH_POLICIES})
    FULL JOIN (
        SELECT next_id AS batch_id, {GRANT_KEY}, condiciones, true AS was_there
        FROM {_DISTINCT_BATCH_POLICIES} WHERE next_id IS NOT NULL
    ) USING (batch_id, {GRANT_KEY}, condiciones)
    GROUP BY ALL
"""

POLICY_VERSIONS = f"""
    SELECT {GRANT_KEY}, condiciones, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
           count(*) AS n_batches, timezone('UTC', arg_min(started, batch_id)) AS valid_from,
           timezone('UTC', arg_max_null(next_started, batch_id)) AS valid_to
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY {GRANT_KEY}, condiciones ORDER BY batch_id) AS life
        FROM {_DISTINCT_BATCH_POLICIES}
    )
    GROUP BY {GRANT_KEY}, condiciones, life
"""

POLICIES_AS_OF = f"""
    SELECT DISTINCT as_of, batch_id, {GRANT_KEY}, condiciones
    FROM (
        SELECT as_of, (SELECT max(batch_id) FROM {BATCHES} WHERE timezone('UTC', started) <= as_of) AS batch_id
        FROM generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-04-01', INTERVAL 1 MONTH) months(as_of)
    )
    JOIN policy_audit USING (batch_id)
"""

MIGRATE_LEGACY_AUDIT = f"""
    SELECT {POLICY_COLUMNS}, timezone('UTC', min(fecha)) AS fecha, batch_id, {POLICY_HASH} AS hash_id,
           if(batch_id = {LAST_BATCH}, 'VIGENTE', 'DEPRECADO') AS estado,
           bool_or(policy_audit.hash_id <> {POLICY_HASH}) AS rehashed
    FROM policy_audit GROUP BY batch_id, {POLICY_COLUMNS}
"""

AUTHORIZE_REQUESTS = f"SELECT request_id, batch_id, granted FROM {REQUEST_DECISIONS}"

UNUSED_GRANTS = f"""
    SELECT {TABLE_KEY}, policy_name, usuario, count(DISTINCT request_id) AS n_requests,
           timezone('UTC', max(requested_at)) AS last_requested_at
    FROM live_policies
    LEFT JOIN (FROM read_requests WHERE requested_at < TIMESTAMPTZ '2025-04-01 00:00:00+00') USING ({GRANT_KEY})
    WHERE starts_with(usuario, 'user:')
    GROUP BY {GRANT_KEY}, policy_name HAVING (last_requested_at >= TIMESTAMP '2025-03-02') IS NOT TRUE
"""
