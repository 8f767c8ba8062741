"""Brute-force DuckDB reference implementations of the queries with the same names. Ids must be unique."""

_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_WHITESPACE_SQL = "concat(' ', chr(9), chr(10), chr(11), chr(12), chr(13))"

# Requires a vertex table ``ids(id)`` and an edge table ``links(one, other)`` with each edge in both directions.
_CONNECTED_COMPONENTS_SQL = """
    reach(id, reached) AS (
        SELECT id, id FROM ids
        UNION
        SELECT id, other FROM reach JOIN links ON one = reached
    ),
    classes AS (
        SELECT id, min(reached) AS lowest, (SELECT count(*) FROM links WHERE one = id) AS n_links
        FROM reach GROUP BY id
    )
"""


def _word_ngrams_sql(table: str, key: str, length: int) -> str:
    """Build SQL for the n-gram ``run`` of up to ``length`` words at each ``start``; ``n`` is the row's word count."""
    return f"""
        SELECT {key}, start, n, string_agg(word, ' ') OVER (
            PARTITION BY {key} ORDER BY start ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING
        ) AS run
        FROM (SELECT {key}, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS start FROM {table})
    """


DEDUPLICATED_LINES_SQL = f"""
    WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
    lines AS (SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place FROM split),
    keyed AS (
        SELECT *, translate(trim(line, {_WHITESPACE_SQL}), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
        FROM lines
    ),
    marked AS (SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped FROM keyed)
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
    FROM marked GROUP BY doc_id
"""

EMBEDDING_DUPLICATES_SQL = f"""
    WITH RECURSIVE ids AS (SELECT vec_id AS id FROM embeddings),
    usable AS MATERIALIZED (
        SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
          AND len(list_filter(embedding, lambda x: x <> 0)) > 0
    ),
    links AS MATERIALIZED (
        SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b
        ON a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.95
    ),
    {_CONNECTED_COMPONENTS_SQL}
    SELECT id AS vec_id, n_links, lowest AS component_id, id = lowest AS kept FROM classes
"""

ARCHIVED_PAGES_SQL = """
    WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
    records AS (SELECT *, sha1(payload) AS hex, min(page_id) OVER (PARTITION BY payload) AS original FROM payloads)
    SELECT page_id, strlen(payload) AS payload_bytes,
           array_to_string(list_transform(range(32), lambda i: substr(
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
               ((('0x' || substr(hex, i // 4 * 5 + 1, 5))::BIGINT >> (15 - i % 4 * 5)) & 31) + 1, 1
           )), '') AS payload_digest,
           if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
    FROM records
"""

SIMILAR_DOCUMENTS_SQL = f"""
    WITH RECURSIVE ids AS (SELECT doc_id AS id, {_WORDS_SQL.format("lower(coalesce(text, ''))")} AS words FROM documents),
    runs AS ({_word_ngrams_sql("ids", "id", 5)}),
    shingles AS (
        SELECT id, run AS shingle FROM runs WHERE start = 0 OR start + 5 <= n
        UNION
        SELECT id, '' FROM ids WHERE len(words) = 0
    ),
    sized AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles),
    links AS MATERIALIZED (
        SELECT a.id AS one, b.id AS other FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.id <> b.id
        GROUP BY a.id, b.id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
    ),
    {_CONNECTED_COMPONENTS_SQL}
    SELECT id AS doc_id, lowest AS class_id, n_links, id = lowest AS kept FROM classes
"""

RULE_VERDICTS_SQL = rf"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS body, {_WORDS_SQL.format("body")} AS words,
               list_filter(string_split(body, chr(10)), lambda line: trim(line, {_WHITESPACE_SQL}) <> '') AS lines
        FROM documents
    ),
    windows AS (FROM ({_word_ngrams_sql("texts", "doc_id", 8)}) WHERE start + 8 <= n),
    repeated AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
    covered AS (
        SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(8) AS steps(step) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           NOT base_failed
               AND 10 * n_symbols <= n_words
               AND 10 * len(regexp_extract_all(body, '\p{{Lu}}')) <= 4 * word_chars
               AND 10 * len(regexp_extract_all(body, '[0-9]')) <= 4 * word_chars
               AND 2 * n_dup_lines <= len(lines)
               AND word_chars BETWEEN 2 * n_words AND 15 * n_words AS kept
    FROM texts LEFT JOIN covered USING (doc_id)
"""

INFILLING_EXAMPLES_SQL = r"""
    WITH split AS (
        SELECT doc_id, coalesce(text, '') AS body, sha256('42:' || doc_id) AS digest,
               regexp_extract_all(body, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units
        FROM documents
    ),
    drawn AS (
        SELECT *, len(units) AS n, [('0x' || substr(digest, 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS h FROM split
    ),
    cut AS (
        SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
               CASE WHEN body = '' OR regexp_matches(body, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
                    WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
        FROM drawn
    ),
    parts AS (
        SELECT *, coalesce(array_to_string(units[1:low], ''), '') AS head,
               coalesce(array_to_string(units[low + 1:high], ''), '') AS middle,
               coalesce(array_to_string(units[high + 1:n], ''), '') AS tail
        FROM cut
    )
    SELECT doc_id, n, form,
           if(form = 'plain', NULL, length(head)) AS prefix_chars,
           if(form = 'plain', NULL, length(middle)) AS middle_chars,
           sha256(CASE form WHEN 'plain' THEN body
                            WHEN 'psm' THEN concat('<P>', head, '<S>', tail, '<M>', middle)
                            ELSE concat('<S>', tail, '<P>', head, '<M>', middle) END) AS output_sha256,
           sha256(body) AS restored_sha256
    FROM parts
"""
