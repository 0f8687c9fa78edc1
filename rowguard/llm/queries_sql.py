"""Reference SQL implementations of the deduplication jobs."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_COMPONENTS = f"""
    WITH RECURSIVE
    split AS (SELECT doc_id, {_WORDS.format(_LOWERED)} AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, array_to_string(words[start : start + 4], ' ') AS shingle
        FROM split, unnest(generate_series(1, greatest(len(words) - 4, 1))) AS starts(start)
        WHERE len(words) > 0),
    sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    sized AS (FROM shingles JOIN sizes USING (doc_id)),
    links AS (
        SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS one FROM documents UNION SELECT doc_id, other FROM reached JOIN links USING (one))
    SELECT doc_id, n AS n_shingles, min(one) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""

REPEATED_PASSAGES = f"""
    WITH split AS (SELECT doc_id, {_WORDS.format("text")} AS words FROM documents),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
    windows AS (
        SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead AS width FROM placed
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
    judged AS (SELECT *, width = 13 AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS repeated FROM windows),
    marked AS (
        SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""
