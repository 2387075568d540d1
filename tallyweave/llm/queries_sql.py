"""The exact corpus reports in DuckDB SQL, stated without the operators' methods."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(coalesce(html, '')) AS sha,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(sha, 1 + 10 * (i // 8), 10))::BIGINT >> (35 - 5 * (i % 8))) & 31)]
        FOR i IN range(32)], '') AS payload_digest,
    CASE WHEN page_id = response THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(response, page_id) AS refers_to
FROM payloads
"""

REPEATED_PASSAGES = f"""
WITH split AS (SELECT doc_id, {_WORDS.format("text")} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, word,
        CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
marked AS (
    SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS starts_repeat FROM windows),
judged AS (
    SELECT doc_id, place, word,
        max(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM marked)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

QUALITY_VERDICTS = f"""
WITH split AS (
    SELECT doc_id, source, coalesce(text, '') AS text, {_WORDS.format("text")} AS words
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered FROM repeated)
    GROUP BY doc_id),
lines AS (
    SELECT *, {_WORDS.format("lower(line)")} AS line_words,
        regexp_replace(array_to_string(line_words, ' '), '[0-9]+', '0', 'g') AS normal
    FROM (SELECT doc_id, source, md5(text) AS page, unnest(string_split(text, chr(10))) AS line
          FROM split)
    WHERE len(line_words) > 0),
counted AS (
    SELECT *, count(DISTINCT page) OVER (PARTITION BY source, normal)
        > greatest(5, 0.01::DOUBLE * count(DISTINCT page) OVER (PARTITION BY source)) AS frequent
    FROM lines),
by_lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines,
        count(*) FILTER (frequent) AS lost_lines,
        sum(len(line_words)) FILTER (frequent) AS lost_words
    FROM counted GROUP BY doc_id),
measured AS (
    SELECT doc_id, len(words) AS n_words,
        coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
        coalesce(lost_lines, 0) AS n_removed_lines,
        (len(words) - coalesce(lost_words, 0))::BIGINT AS n_kept_words
    FROM split LEFT JOIN repeats USING (doc_id) LEFT JOIN by_lines USING (doc_id))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND n_kept_words >= 20 AND 100 * n_kept_words >= 30 * n_words AS kept,
    n_removed_lines, n_kept_words
FROM measured
"""
