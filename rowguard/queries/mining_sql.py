"""SQL equivalents of the mining jobs that have exact results."""

from rowguard.queries.common_sql import GRANT_KEY, TABLE_KEY

ACCESS_CLUSTERS = f"""
    WITH RECURSIVE links AS (
        SELECT DISTINCT a.usuario AS one, b.usuario AS other
        FROM live_policies a JOIN live_policies b USING ({TABLE_KEY}, condiciones)
    ),
    reached(usuario, one) AS (FROM links UNION SELECT usuario, other FROM reached JOIN links USING (one))
    SELECT usuario, min(one) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY usuario
"""

SIMILAR_PRINCIPALS = f"""
    WITH held AS (
        SELECT *, count(*) OVER (PARTITION BY usuario) AS size FROM (SELECT DISTINCT {GRANT_KEY} FROM live_policies)
        QUALIFY size >= 3
    )
    SELECT a.usuario AS usuario_a, b.usuario AS usuario_b, count(*) AS n_shared,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM held a JOIN held b USING ({TABLE_KEY}) WHERE a.usuario < b.usuario
    GROUP BY a.usuario, b.usuario, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
"""
