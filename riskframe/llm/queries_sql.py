"""DuckDB reference implementations of the corpus queries, used for expected results in tests."""

URL_VERDICTS = """
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), urls AS (
    SELECT row_number() OVER () AS row_id, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules
  ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY length(rule) DESC) = 1
"""

LINE_FREQUENCY_VERDICTS = r"""
WITH docs AS (
    SELECT doc_id, coalesce('+' || source, '') AS host, text,
           md5(coalesce('+' || text, '')) AS digest
    FROM documents
), texts AS (
    SELECT digest, body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM (SELECT DISTINCT digest, coalesce(text, '') AS body FROM docs)
), words AS (
    SELECT digest, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT digest, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM words WINDOW w AS (PARTITION BY digest ORDER BY place)
), repeats AS (
    SELECT digest, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(three) OVER (PARTITION BY digest, three) > 1), range(3) r(step)
    GROUP BY digest
), lines AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words,
           regexp_extract_all(regexp_replace(lower(line), '[0-9]', '0', 'g'), '[^\x20\x09-\x0D]+')
               AS normal
    FROM (SELECT digest, unnest(split(body, chr(10))) AS line,
                 generate_subscripts(split(body, chr(10)), 1) AS number FROM texts)
    WHERE line_words > 0
), hosted AS (
    SELECT *, count(*) OVER (PARTITION BY host) AS host_documents
    FROM (SELECT DISTINCT host, digest FROM docs)
), removed AS (
    SELECT DISTINCT host, digest, number, line_words FROM lines JOIN hosted USING (digest)
    QUALIFY count(DISTINCT digest) OVER (PARTITION BY host, normal)
            > least(greatest(0.002 * host_documents, 5), 1000)
), measured AS (
    SELECT host, digest, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           (SELECT count(*) - count(DISTINCT line) FROM lines l WHERE l.digest = t.digest)
               AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           (SELECT count(*) FROM removed r WHERE r.digest = t.digest AND r.host = h.host)
               AS n_removed_lines,
           len(words) - (SELECT coalesce(sum(line_words), 0)::BIGINT FROM removed r
                         WHERE r.digest = t.digest AND r.host = h.host) AS remaining_words
    FROM texts t JOIN hosted h USING (digest) LEFT JOIN repeats USING (digest)
)
SELECT doc_id, measured.* EXCLUDE (host, digest),
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       2 * remaining_words < n_words AS depleted,
       NOT base_failed AND NOT depleted AS kept
FROM docs JOIN measured USING (host, digest)
"""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT DISTINCT 'document' AS kind, doc_id AS id, text FROM documents
    UNION SELECT 'item', item_id, text FROM benchmark
), words AS (
    SELECT kind, id, digest, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT *, md5(text) AS digest, regexp_extract_all(regexp_replace(
              lower(text), '[\p{Thai}\p{Lao}\p{Myanmar}\p{Khmer}\p{Hiragana}\p{Katakana}\p{Han}]',
              ' \0 ', 'g'), '[\pL\pM\pN]+') AS words
          FROM texts)
), runs AS (
    SELECT kind, id, digest, place, list(word) OVER (
        PARTITION BY kind, id, digest ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS run
    FROM words
), shingles AS (
    SELECT DISTINCT kind, id, digest, run[:width] AS shingle FROM runs, range(1, 6) r(width)
    WHERE kind = 'document' OR width = len(run) AND (width = 5 OR place = 1)
), items AS (
    SELECT *, count(*) OVER (PARTITION BY id, digest) AS item_shingles
    FROM shingles WHERE kind = 'item'
)
SELECT d.id AS doc_id, i.id AS item_id, item_shingles, count(*) AS shared_shingles,
       count(*) / item_shingles AS containment
FROM shingles d JOIN items i USING (shingle) WHERE d.kind = 'document'
GROUP BY d.id, d.digest, i.id, i.digest, item_shingles HAVING 5 * count(*) >= 4 * item_shingles
"""

BACKOFF_SCORES = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, list_filter(list_transform(
        regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                     'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'),
        lambda w: regexp_replace(w, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')), lambda w: w != ''
    ) AS words
    FROM documents
), ngrams AS (
    SELECT row_id, place, one, lag(one) OVER w || ' ' || one AS two,
           lag(one, 2) OVER w || ' ' || lag(one) OVER w || ' ' || one AS three
    FROM (SELECT row_id, unnest(words) AS one, generate_subscripts(words, 1) AS place FROM docs)
    WINDOW w AS (PARTITION BY row_id ORDER BY place)
), elsewhere AS (
    SELECT row_id, place, count(*) OVER () - count(*) OVER (PARTITION BY row_id) AS c0,
        count(one) OVER (PARTITION BY one) - count(one) OVER (PARTITION BY one, row_id) AS c1,
        count(two) OVER (PARTITION BY two) - count(two) OVER (PARTITION BY two, row_id) AS c2,
        count(three) OVER (PARTITION BY three)
            - count(three) OVER (PARTITION BY three, row_id) AS c3
    FROM ngrams
), scored AS (
    SELECT row_id, sign(c1) + sign(c2) + sign(c3) AS longest,
           CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER w
                WHEN c2 > 0 THEN c2 / lag(c1) OVER w
                ELSE greatest(c1, 1) / greatest(c0, 1) END
           * pow(0.4, least(place, 3) - longest) AS score
    FROM elsewhere WINDOW w AS (PARTITION BY row_id ORDER BY place)
)
SELECT any_value(doc_id) AS doc_id, count(score) AS n_words,
       coalesce(sum(log10(score)), 0) AS log10_score, pow(10, -avg(log10(score))) AS perplexity,
       count(*) FILTER (longest = 0) AS n_unknown,
       count(*) FILTER (longest = 1) AS n_unigram_hits,
       count(*) FILTER (longest = 2) AS n_bigram_hits,
       count(*) FILTER (longest = 3) AS n_trigram_hits
FROM docs LEFT JOIN scored USING (row_id) GROUP BY row_id
"""
