"""DuckDB reference SQL for the expected corpus query results, where expressible in SQL."""

_WORDS_CTE = r"""
    worded AS (
        SELECT doc_id, coalesce(text, '') AS text,
               regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    placed AS (
        SELECT doc_id, len(words) AS n, unnest(words) AS word,
               unnest(range(len(words))) AS place
        FROM worded)"""

# All columns of ``quality_verdicts`` that do not depend on the isolation forest.
RULE_STATISTICS = rf"""
    WITH {_WORDS_CTE},
    triples AS (
        SELECT doc_id, place, [word, lead(word) OVER text, lead(word, 2) OVER text] AS triple
        FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY place + 3 <= n),
    repeats AS (
        SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
        FROM (FROM triples QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1),
             range(3) AS steps(step)
        GROUP BY doc_id),
    lines AS (
        SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines
        FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM worded)
        WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id),
    counted AS (
        SELECT doc_id, len(words) AS n_words,
               length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
               len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
               coalesce(n_dup_lines, 0) AS n_dup_lines,
               coalesce(n_repeat_words, 0) AS n_repeat_words
        FROM worded LEFT JOIN lines USING (doc_id) LEFT JOIN repeats USING (doc_id))
    SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed FROM counted"""

# The number of words that ``texts_without_repeats`` removes, using a 50-word sliding window.
REMOVED_WORDS = f"""
    WITH {_WORDS_CTE},
    windows AS (
        SELECT doc_id, place, md5(array_to_string(words[place + 1:place + 50], ' ')) AS passage
        FROM (SELECT doc_id, words, unnest(range(len(words) - 49)) AS place FROM worded)),
    removed AS (
        SELECT doc_id, count(DISTINCT place + step) AS removed_words
        FROM (FROM windows
              QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1),
             range(50) AS steps(step)
        GROUP BY doc_id)
    SELECT doc_id, coalesce(removed_words, 0) AS removed_words
    FROM documents LEFT JOIN removed USING (doc_id)"""

NEAREST_VECTORS = """
    WITH components AS (
        SELECT vec_id, unnest(range(len(embedding))) AS dimension,
               floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS x
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
    scores AS (
        SELECT query.vec_id AS query_id, other.vec_id, sum(query.x * other.x)::BIGINT AS score
        FROM components AS query JOIN components AS other USING (dimension)
        WHERE query.vec_id % 50 = 0 AND other.vec_id <> query.vec_id GROUP BY ALL)
    SELECT query_id,
           (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
           vec_id, score
    FROM scores QUALIFY rank <= 5"""
