-- Each document's measurements, failure bits and verdict under version 2 of the policy.
WITH texts AS (
    SELECT
        doc_id,
        coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS three
    FROM placed
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), recurring AS (
    SELECT doc_id, place FROM windows WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM recurring)
    GROUP BY doc_id
), measured AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        length(regexp_replace(whole, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        length(regexp_replace(whole, '[^\p{L}\p{M}]', '', 'g')) AS n_letters,
        length(regexp_replace(whole, '[^\p{Lu}]', '', 'g')) AS n_capitals
    FROM texts LEFT JOIN covered USING (doc_id)
), judged AS (
    SELECT
        *,
        (n_words < 50)::BIGINT
        + 2 * (100 * n_repeat_words > 50 * n_words)::BIGINT
        + 4 * (100 * n_dup_lines > 50 * n_lines)::BIGINT
        + 8 * (100 * n_symbols > 20 * n_words)::BIGINT
        + 16 * (100 * n_capitals > 50 * n_letters)::BIGINT
        + 32 * (100 * n_letters < 60 * word_chars)::BIGINT
        + 64 * (word_chars < 2 * n_words)::BIGINT
        + 128 * (word_chars > 15 * n_words)::BIGINT
        + 256 * (100 * n_repeat_words > 20 * n_words)::BIGINT
        + 512 * (100 * n_dup_lines > 20 * n_lines)::BIGINT
        + 1024 * (n_words < 5 * n_lines)::BIGINT
        + 2048 * (n_words > 100000)::BIGINT AS failure_bits
    FROM measured
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failure_bits % 4 > 0 AS base_failed,
    failure_bits % 256 = 0 AS kept,
    n_lines, n_letters, n_capitals, failure_bits,
    2 AS policy_version
FROM judged
