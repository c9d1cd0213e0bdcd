"""What two of the corpus queries return, stated in plain DuckDB SQL. The tests compare the two."""

from string import ascii_lowercase, ascii_uppercase


def _words_sql(pattern: str) -> str:
    return f"regexp_extract_all(translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '{pattern}')"


def _shingles_sql(width: int) -> str:
    """All runs of ``width`` of the ``words``, or the whole of fewer."""
    count = f"greatest(len(words) - {width - 1}, least(len(words), 1))"
    return f"[array_to_string(words[place + 1 : place + {width}], ' ') FOR place IN range({count})]"


_SPLIT_AT_WHITESPACE = _words_sql(r"[^\x20\x09-\x0D]+")
_SPLIT_AT_PUNCTUATION = _words_sql(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

JACCARD_JOIN = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_SPLIT_AT_WHITESPACE} AS words FROM documents),
sets AS (SELECT doc_id, list_distinct({_shingles_sql(5)}) AS shingles FROM split),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS partner FROM postings a JOIN postings b USING (shingle) WHERE a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT partner, other FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(other) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
"""

BENCHMARK_CONTAMINATION = f"""
WITH items AS (SELECT item_id, {_SPLIT_AT_PUNCTUATION} AS words FROM benchmark),
patterns AS (SELECT item_id::VARCHAR AS item, least(len(words), 13) AS width, unnest({_shingles_sql(13)}) AS run FROM items),
split AS (SELECT doc_id, {_SPLIT_AT_PUNCTUATION} AS words FROM documents),
runs AS (
    SELECT doc_id, unnest(range(len(words) - width + 1)) AS first_word,
           unnest([array_to_string(words[n + 1 : n + width], ' ') FOR n IN range(len(words) - width + 1)]) AS run
    FROM split, (SELECT DISTINCT width FROM patterns)
),
hits AS (
    SELECT doc_id, item, unnest(range(first_word, first_word + width)) AS word FROM runs JOIN patterns USING (run)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""
