"""DuckDB reference queries used by tests to validate the output columns that SQL can express."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

BASE_MEASUREMENTS = rf"""
WITH texts AS (
    SELECT doc_id, {_WORDS} AS words,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
numbered AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS w
    FROM numbered),
repeated AS (
    SELECT doc_id, place FROM windows WHERE place >= 7
    QUALIFY count(*) OVER (PARTITION BY doc_id, w) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place - 7, place + 1)) AS place FROM repeated) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(list_sum([length(x) FOR x IN words]), 0) AS word_chars,
       n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

SOURCE_SIZES = f"""
SELECT doc_id, size, sum(size) OVER (PARTITION BY source) AS source_size
FROM (SELECT doc_id, source, len({_WORDS}) AS size FROM documents)
"""

LISTED_RULE_MATCHES = """
WITH urls AS (
    SELECT page_id, lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
rules (domain, prefix) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/'))
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""
