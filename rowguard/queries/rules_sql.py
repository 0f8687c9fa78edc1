"""SQL equivalents of the rule compilation and inspection jobs."""

from rowguard.queries.common_sql import (
    ATOM_1,
    COMPILED_POLICIES,
    GRANT_KEY,
    KEYED_RULES,
    POLICY_NAME,
    QUOTED_TABLE,
    TABLE_KEY,
)

COMPILE_POLICIES = f"SELECT * FROM {COMPILED_POLICIES}"

UNPIVOT_CONDITIONS = """
    SELECT *, dimension || ' ' || condicion AS atom
    FROM (
        SELECT rule_no, 1 AS pair_no, dimension_1 AS dimension, condicion_1 AS condicion FROM access_rules
        UNION ALL SELECT rule_no, 2, dimension_2, condicion_2 FROM access_rules
    )
    WHERE dimension IS NOT NULL OR condicion IS NOT NULL
"""

_BY_WRITTEN_USER = f"""(
    SELECT {TABLE_KEY}, written_user, usuario, {POLICY_NAME} AS policy_name,
           string_agg(rule_text, ' OR ' ORDER BY rule_no) AS condiciones, arg_max(atoms, rule_no) AS last_atoms
    FROM {KEYED_RULES} GROUP BY {GRANT_KEY}, written_user HAVING condiciones IS NOT NULL
)"""

_QUOTE = """CASE WHEN contains(atom, '''') AND NOT contains(atom, '"') THEN '"' ELSE '''' END"""

LAST_RULE_HASH = rf"""
    SELECT * EXCLUDE (last_atoms), sha256(concat_ws('|', proyecto, dataset, usuario, concat('[', array_to_string(
        list_transform(last_atoms, lambda atom: {_QUOTE} || array_to_string(
            list_transform(regexp_extract_all(atom, '(?s).'), lambda c: CASE
                WHEN c = '\' OR c = {_QUOTE} THEN '\' || c
                WHEN c = chr(10) THEN '\n' WHEN c = chr(13) THEN '\r' WHEN c = chr(9) THEN '\t'
                WHEN regexp_matches(c, '[ \pL\pM\pN\pP\pS]') THEN c
                WHEN unicode(c) < 256 THEN printf('\x%02x', unicode(c))
                WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
                ELSE printf('\U%08x', unicode(c)) END), '') || {_QUOTE}), ', '), ']'))) AS hash_id
    FROM {_BY_WRITTEN_USER}
"""

LAST_POLICY_WINS = f"""
    SELECT {TABLE_KEY}, policy_name, written_user, usuario, condiciones, count(*) OVER namesakes - 1 AS n_replaced
    FROM {_BY_WRITTEN_USER} WINDOW namesakes AS (PARTITION BY {TABLE_KEY}, policy_name)
    QUALIFY written_user = max(written_user) OVER namesakes
"""

POLICY_NAME_COLLISIONS = f"""
    SELECT {TABLE_KEY}, policy_name, usuario, count(*) OVER namesakes AS n_principals,
           usuario = max(usuario) OVER namesakes AS survives
    FROM {COMPILED_POLICIES} WINDOW namesakes AS (PARTITION BY {TABLE_KEY}, policy_name) QUALIFY n_principals > 1
"""

RENDER_CREATE_DDL = rf"""
    SELECT {GRANT_KEY}, 'CREATE OR REPLACE ROW ACCESS POLICY ' || policy_name || ' ON ' || {QUOTED_TABLE}
        || ' GRANT TO (''' || replace(replace(usuario, '\', '\\'), '''', '\''')
        || ''') FILTER USING (' || condiciones || ');' AS ddl
    FROM {COMPILED_POLICIES}
"""

REDUNDANT_RULES = f"""
    WITH plain AS (
        FROM {KEYED_RULES}
        WHERE rule_text IS NOT NULL AND len(list_filter(atoms, lambda atom: atom ILIKE '% or %')) = 0
    )
    SELECT a.rule_no,
           CASE WHEN bool_and(list_has_all(b.atoms, a.atoms)) THEN 'duplicate' ELSE 'subsumed' END AS kind,
           min(b.rule_no) AS covered_by
    FROM plain a JOIN plain b USING ({GRANT_KEY})
    WHERE list_has_all(a.atoms, b.atoms) AND (b.rule_no < a.rule_no OR NOT list_has_all(b.atoms, a.atoms))
    GROUP BY a.rule_no
"""

_WHITESPACE_PATTERN = r"[ \t\r\n]*"
_LITERAL_PATTERN = r"(?:-?[0-9]+|''[^''\\]*'')"

EQUALITY_GRANTS = rf"""
    WITH single AS (
        SELECT {GRANT_KEY}, if({ATOM_1} IS NULL, dimension_2, dimension_1) AS dimension,
               if({ATOM_1} IS NULL, condicion_2, condicion_1) AS condicion
        FROM {KEYED_RULES} WHERE len(atoms) = 1
    )
    SELECT DISTINCT {GRANT_KEY}, lower(regexp_extract(dimension, '\w+')) AS column_name,
           trim(unnest(regexp_extract_all(condicion, '{_LITERAL_PATTERN}')), '''') AS allowed_value
    FROM single
    WHERE regexp_full_match(dimension, '{_WHITESPACE_PATTERN}\w+{_WHITESPACE_PATTERN}') AND regexp_full_match(condicion,
        '{_WHITESPACE_PATTERN}(={_WHITESPACE_PATTERN}{_LITERAL_PATTERN}|[Ii][Nn]{_WHITESPACE_PATTERN}\(({_WHITESPACE_PATTERN}{_LITERAL_PATTERN}{_WHITESPACE_PATTERN},)*{_WHITESPACE_PATTERN}{_LITERAL_PATTERN}{_WHITESPACE_PATTERN}\)){_WHITESPACE_PATTERN}')
"""
