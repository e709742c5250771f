"""DuckDB equivalents of the training-data queries, for the results that can be expressed in SQL."""

from millrace.llm.decontamination import UNSPACED_SCRIPT_RANGES

_LOWERCASE_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _shingles_sql(table: str, id_col: str, tokens_sql: str, width: int) -> str:
    """Build a query that returns one row per text and distinct shingle."""
    lead_exprs = ", ".join(
        f"lead(word, {offset}) OVER onward" for offset in range(width)
    )
    return f"""
    SELECT DISTINCT {id_col}, concat_ws(' ', {lead_exprs}) AS shingle
    FROM (
        SELECT {id_col}, unnest(words) AS word, unnest(range(len(words))) AS place
        FROM (SELECT {id_col}, {tokens_sql} AS words FROM {table}))
    WINDOW onward AS (PARTITION BY {id_col} ORDER BY place)
    QUALIFY place = 0 OR lead(word, {width - 1}) OVER onward IS NOT NULL
    """


def _with_size_sql(shingles_sql: str, id_col: str) -> str:
    return (
        f"SELECT *, count(*) OVER (PARTITION BY {id_col}) AS size FROM ({shingles_sql})"
    )


_SEGMENTED_TEXT_SQL = rf"regexp_replace(lower(coalesce(text, '')), '[{UNSPACED_SCRIPT_RANGES}]', ' \0 ', 'g')"
_UNICODE_TOKENS_SQL = rf"regexp_extract_all({_SEGMENTED_TEXT_SQL}, '[\pL\pN\pM]+|[{UNSPACED_SCRIPT_RANGES}]')"

BENCHMARK_CONTAMINATION = f"""
WITH leaks AS (
    SELECT doc_id, item_id, count(*) AS shared, items.size
    FROM ({" UNION ".join(_shingles_sql("documents", "doc_id", _UNICODE_TOKENS_SQL, width) for width in range(1, 6))}) docs
    JOIN ({_with_size_sql(_shingles_sql("benchmark", "item_id", _UNICODE_TOKENS_SQL, 5), "item_id")}) items USING (shingle)
    GROUP BY ALL HAVING 5 * shared >= 4 * items.size
)
SELECT doc_id, count(shared) > 0 AS contaminated, count(shared) AS n_items,
    coalesce(max(shared / size), 0) AS containment
FROM documents LEFT JOIN leaks USING (doc_id) GROUP BY doc_id
"""

LICENSE_PHRASES = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
labelled AS (
    SELECT doc_id, place, CASE
        WHEN word = 'cc' AND lead(word) OVER onward = 'by' THEN 'cc-by'
        WHEN [word, lead(word) OVER onward, lead(word, 2) OVER onward] = ['general', 'public', 'license'] THEN 'gpl'
        WHEN [word, lead(word) OVER onward, lead(word, 2) OVER onward] = ['all', 'rights', 'reserved'] THEN 'reserved'
    END AS label
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN labelled USING (doc_id) GROUP BY 1, 2
"""

_WHITESPACE_TOKENS_SQL = rf"regexp_extract_all({_LOWERCASE_SQL}, '[^\x20\x09-\x0D]+')"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE sets AS ({_with_size_sql(_shingles_sql("documents", "doc_id", _WHITESPACE_TOKENS_SQL, 3), "doc_id")}),
links AS (
    SELECT a.doc_id AS source, b.doc_id AS target FROM sets a JOIN sets b USING (shingle)
    WHERE a.doc_id <> b.doc_id GROUP BY 1, 2, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, target FROM reach JOIN links ON reached = source
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach LEFT JOIN (SELECT DISTINCT doc_id, size FROM sets) USING (doc_id) GROUP BY 1, 2
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""
