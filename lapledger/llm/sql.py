"""DuckDB reference implementation of ``quality_verdicts``, using joins and aggregations over words and lines."""

QUALITY_VERDICTS = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT row_no, place, word = lag(word) OVER own AS stutters,
           word || ' ' || lead(word, 1) OVER own || ' ' || lead(word, 2) OVER own
                || ' ' || lead(word, 3) OVER own || ' ' || lead(word, 4) OVER own AS five
    FROM words WINDOW own AS (PARTITION BY row_no ORDER BY place)
), repeats AS (
    SELECT row_no, count(DISTINCT covered) AS n_repeat_words
    FROM (
        SELECT row_no, unnest(range(place, place + 5)) AS covered
        FROM (SELECT * FROM windows WHERE five IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, five) > 1)
    )
    GROUP BY row_no
), stutters AS (
    SELECT row_no, count(*) AS n_stutters FROM windows WHERE stutters GROUP BY row_no
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           len(lines) AS n_lines,
           coalesce(n_stutters, 0) AS n_stutters,
           len(regexp_extract_all(body, '[\p{L}\p{M}]')) AS n_letters,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
           len(list_filter(lines, lambda line: regexp_matches(line, '^[•*-]'))) AS n_bullet_lines,
           len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…)$'))) AS n_ellipsis_lines,
           len(list_intersect(words, ['the', 'be', 'to', 'of', 'and', 'that', 'have', 'with'])) AS n_stop_words
    FROM texts LEFT JOIN repeats USING (row_no) LEFT JOIN stutters USING (row_no)
)
SELECT *,
       (n_words < 10)::BIGINT + 2 * (5 * n_repeat_words > n_words)::INT + 4 * (n_words < 50)::INT
           + 8 * (n_words > 100000)::INT + 16 * (word_chars < 3 * n_words OR word_chars > 10 * n_words)::INT
           + 32 * (word_chars < 2 * n_words OR word_chars > 25 * n_words)::INT
           + 64 * (10 * n_symbols > n_words)::INT + 128 * (5 * n_symbols > n_words)::INT
           + 256 * (10 * n_dup_lines > 3 * n_lines)::INT + 512 * (2 * n_dup_lines > n_lines)::INT
           + 1024 * (10 * n_stutters > 3 * n_words)::INT + 2048 * (5 * n_capitals > 3 * n_letters)::INT
           + 4096 * (5 * n_letters < 2 * word_chars)::INT + 8192 * (10 * n_bullet_lines > 9 * n_lines)::INT
           + 16384 * (10 * n_ellipsis_lines > 3 * n_lines)::INT + 32768 * (n_stop_words < 2)::INT AS failure_bits,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       failure_bits & (1 + 2 + 32 + 128 + 512 + 1024 + 2048 + 4096) = 0 AS kept,
       'multilingual-1' AS policy
FROM measured
"""
