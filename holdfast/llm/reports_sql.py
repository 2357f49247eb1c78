"""Reference queries that independently verify the corpus reports that can be expressed in DuckDB SQL."""

EXACT_DUPLICATES = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id NULLS LAST) = 1 AS kept, text_sha256
FROM digests WINDOW copies AS (PARTITION BY text_sha256)"""

_NORMALIZED_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH items AS (SELECT coalesce(item_id::VARCHAR, '') AS item_id, {_NORMALIZED_WORDS_SQL} AS words FROM benchmark),
starts AS (SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS place FROM items WHERE len(words) > 0),
windows AS (SELECT DISTINCT item_id, words[place:place + 9] AS phrase FROM starts),
widths AS (SELECT DISTINCT len(phrase) AS width FROM windows),
texts AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents),
words AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
outlooks AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM words),
phrases AS (SELECT row_no, place, width, ahead[:width] AS phrase FROM outlooks JOIN widths ON width <= len(ahead)),
hits AS (
    SELECT row_no, item_id, unnest(range(place, place + width)) AS hit FROM phrases JOIN windows USING (phrase)),
found AS (
    SELECT row_no, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id)) AS ids FROM hits GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, ids IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (row_no)"""

REPEATED_PASSAGES = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS content, count(*) OVER ahead = 35 AS is_whole
    FROM words WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
judged AS (SELECT row_no, place, word, is_whole AND count(*) OVER (PARTITION BY content) > 1 AS repeats FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING) AS is_removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (row_no) GROUP BY row_no, doc_id"""
