"""DuckDB SQL reference implementations of the corpus queries, over a ``documents`` table.

These queries favour simplicity and are intended for validating results on small tables.
Where a corpus query applies extra heuristics, only the columns independent of them are returned.
"""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATES = r"""
WITH digests AS (
    SELECT doc_id,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER equal AS keep_id,
       count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept,
       text_sha256
FROM digests
WINDOW equal AS (PARTITION BY text_sha256)
"""

REPEATED_LINES = rf"""
WITH lines AS (
    SELECT doc_id,
           unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS number,
           regexp_replace(unnest(string_split({_LOWERCASE_TEXT_SQL}, chr(10))),
                          '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS line_key
    FROM documents
), judged AS (
    SELECT *, length(line_key) >= 40 AND count(DISTINCT doc_id) OVER equal >= 5
              AND doc_id < max(doc_id) OVER equal AS dropped
    FROM lines
    WINDOW equal AS (PARTITION BY line_key)
)
SELECT doc_id,
       count(*) AS n_lines,
       count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged
GROUP BY doc_id
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 4], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 3, 2))) AS place FROM split)
    WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT one.doc_id AS a, other.doc_id AS b
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY a, b, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reach JOIN links ON reached = a
)
SELECT doc_id,
       (SELECT count(*) FROM shingles WHERE shingles.doc_id = reach.doc_id) AS n_shingles,
       min(reached) AS component_id
FROM reach
GROUP BY doc_id
"""

BASE_LICENSE_PHRASES = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), phrases(first_word, size, phrase, label) AS (
    VALUES ('gnu', 4, 'gnu general public license', 'gpl'), ('cc', 2, 'cc by', 'cc-by'),
           ('apache', 2, 'apache license', 'apache'), ('mit', 2, 'mit license', 'mit')
), places AS (
    SELECT doc_id, place - 1 AS place, label
    FROM (SELECT *, unnest(words) AS first_word, generate_subscripts(words, 1) AS place FROM split)
    JOIN phrases USING (first_word)
    WHERE array_to_string(words[place:place + size - 1], ' ') = phrase
)
SELECT doc_id,
       max(len(words)) AS n_words,
       count(place) AS n_base,
       min(place) AS first_word,
       max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id)
GROUP BY doc_id
"""

TEXT_SIGNALS = r"""
WITH split AS (
    SELECT doc_id,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
), repeats AS (
    SELECT doc_id, place
    FROM (
        SELECT doc_id, place, lead(word, 4) OVER in_text AS last_word,
               string_agg(word, ' ') OVER (in_text ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
                   AS phrase
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
              FROM split)
        WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
    )
    WHERE last_word IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS n_words
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS word FROM repeats)
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       word_chars,
       n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered.n_words, 0) AS n_repeat_words,
       len(words) < 10 OR 100 * n_repeat_words > 20 * len(words) AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""
