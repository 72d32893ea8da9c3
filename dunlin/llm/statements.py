"""Reference DuckDB SQL to independently validate the queries expressible in SQL. Runs on views of the corpus tables."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATES = r"""
WITH keyed AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS squeezed
    FROM documents
), grouped AS (
    SELECT doc_id, first_value(doc_id) OVER (PARTITION BY squeezed ORDER BY code_points DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY squeezed) AS group_size, sha256(squeezed) AS text_sha256
    FROM keyed
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM grouped
"""

REPEATED_WINDOWS = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL.format("text")} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS total FROM texts),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
              AS content
    FROM words
), judged AS (
    SELECT *, place + 19 <= total AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id,
           {_WORDS_SQL.format("translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')")} AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS total FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
           AS shingle
    FROM words
    QUALIFY place <= greatest(total - 4, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""

BENCHMARK_OVERLAP = rf"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, {_LOWERCASE_SQL} AS text FROM documents
    UNION ALL
    SELECT NULL, CAST(item_id AS varchar), {_LOWERCASE_SQL} FROM benchmark
), split AS MATERIALIZED (
    SELECT doc_id, item_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM texts
), items AS (
    SELECT item_id, words, least(len(words), 10) AS length FROM split WHERE doc_id IS NULL AND len(words) > 0
), item_windows AS (
    SELECT item_id, unnest([words[start:start + length - 1] FOR start IN range(1, len(words) - length + 2)]) AS content
    FROM items
), document_windows AS (
    SELECT doc_id, length, unnest(range(1, len(words) - length + 2)) AS first,
           unnest([words[start:start + length - 1] FOR start IN range(1, len(words) - length + 2)]) AS content
    FROM split, (SELECT DISTINCT length FROM items)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id, unnest(range(first, first + length)) AS place
    FROM document_windows JOIN item_windows USING (content)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split WHERE doc_id IS NOT NULL) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

TOP_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array({_LOWERCASE_SQL}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), occurrences AS (
    SELECT lang, unnest([words[start:start + size - 1] FOR start IN range(1, len(words) - size + 2)]) AS words
    FROM pieces, range(1, 6) sizes(size)
), counts AS MATERIALIZED (SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL),
totals AS (SELECT lang, CAST(sum(f) AS bigint) AS n FROM counts WHERE len(words) = 1 GROUP BY lang),
frequent AS MATERIALIZED (SELECT * FROM counts WHERE f >= 100),
parts AS (
    SELECT lang, words[first:last] AS words, f
    FROM frequent, range(1, 6) firsts(first), range(1, 6) lasts(last)
    WHERE first < last AND last <= len(words) AND last - first + 1 < len(words)
), cuts AS (
    SELECT whole.lang, array_to_string(whole.words, ' ') AS phrase, whole.f AS a, head.f AS l, rest.f AS r, n,
           CAST(CAST(1000 AS hugeint) * whole.f * n // (CAST(head.f AS hugeint) * rest.f) AS bigint) AS score
    FROM frequent whole
    JOIN totals USING (lang)
    JOIN range(1, 5) places(cut) ON cut < len(whole.words)
    JOIN frequent head ON head.lang = whole.lang AND head.words = whole.words[:cut]
    JOIN frequent rest ON rest.lang = whole.lang AND rest.words = whole.words[cut + 1:]
    ANTI JOIN parts ON parts.lang = whole.lang AND parts.words = whole.words AND parts.f >= whole.f
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, cut) = 1
)
SELECT *, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank
FROM cuts
QUALIFY rank <= 2000
"""
