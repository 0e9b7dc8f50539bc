"""DuckDB SQL that states what the index jobs compute, used by the tests as an independent check.

The tables are registered as views under their own names. DuckDB's ``lower`` lacks the
final-sigma rule and the special lower case of dotted capital I, so ``WORD_OF_TOKEN`` adds
both; DuckDB compares strings by UTF-8 bytes, so ``UTF16_KEY_OF_WORD`` builds the list of
UTF-16 code units for ordering words that hold characters above U+FFFF.
"""

# Lower case of a token named ``token``: Unicode lower case with dotted capital I mapped to
# 'i' + U+0307 and a sigma that ends a word (no letter after it) written as final sigma.
WORD_OF_TOKEN = (
    "regexp_replace(lower(replace(token, 'İ', 'i' || chr(775))), "
    "'(\\pL)σ(\\PL|$)', '\\1ς\\2', 'g')"
)

# UTF-16 code units of a string column ``word`` as a list, for ordering like Java strings.
UTF16_KEY_OF_WORD = (
    "flatten(list_transform(string_split(word, ''), lambda c: CASE WHEN unicode(c) >= 65536 "
    "THEN [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)] "
    "ELSE [unicode(c)] END))"
)

# The readable corpus: each line_id once, of listed, newest, non-hidden files; doc = base name.
CORPUS_LINES = """
files AS (
  SELECT file_id, regexp_extract(path, '[^/]*$') AS doc,
         version = max(version) OVER (PARTITION BY path) AS current
  FROM corpus_files
),
visible AS (
  SELECT file_id, doc FROM files
  WHERE current AND NOT (starts_with(doc, '_') OR starts_with(doc, '.'))
),
lines AS (
  SELECT DISTINCT l.line_id, l.file_id, v.doc, l.line
  FROM corpus_lines l JOIN visible v USING (file_id)
)"""

# Postings (word, doc, tf) over the readable corpus.
POSTINGS = (
    "WITH"
    + CORPUS_LINES
    + """,
tokens AS (
  SELECT doc, unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS token FROM lines
),
words AS (SELECT doc, """
    + WORD_OF_TOKEN
    + """ AS word FROM tokens),
postings AS (SELECT word, doc, count(*)::BIGINT AS tf FROM words GROUP BY word, doc)
"""
)

TERM_FREQUENCY_SQL = POSTINGS + "SELECT word, doc, tf FROM postings"

DOCUMENT_FREQUENCY_SQL = POSTINGS + "SELECT word, count(*)::BIGINT AS df FROM postings GROUP BY word"

INVERTED_INDEX_SQL = (
    POSTINGS
    + """SELECT word, count(*)::BIGINT AS df,
       word || chr(9) || ': ' || count(*) || ' :'
            || string_agg(' (' || doc || ', ' || tf || ')', '' ORDER BY doc) AS line
FROM postings GROUP BY word"""
)

COLLECTION_FREQUENCY_SQL = (
    POSTINGS + "SELECT word, sum(tf)::BIGINT AS cf, count(*)::BIGINT AS df FROM postings GROUP BY word"
)

CORPUS_STATS_SQL = (
    POSTINGS
    + """, per_word AS (SELECT word, count(*) AS df, sum(tf) AS cf FROM postings GROUP BY word)
SELECT (SELECT count(DISTINCT doc) FROM postings)::BIGINT AS n_documents,
       coalesce(sum(cf), 0)::BIGINT AS n_tokens, coalesce(sum(df), 0)::BIGINT AS n_postings,
       count(*)::BIGINT AS n_words, max(df)::BIGINT AS max_df
FROM per_word"""
)

DOCUMENT_LENGTHS_SQL = (
    POSTINGS
    + """, per_lines AS (
  SELECT doc, count(DISTINCT file_id)::BIGINT AS n_files, count(*)::BIGINT AS n_lines
  FROM lines GROUP BY doc
), per_postings AS (
  SELECT doc, sum(tf)::BIGINT AS n_tokens, count(*)::BIGINT AS n_words FROM postings GROUP BY doc
)
SELECT doc, n_files, n_lines, coalesce(n_tokens, 0)::BIGINT AS n_tokens,
       coalesce(n_words, 0)::BIGINT AS n_words
FROM per_lines LEFT JOIN per_postings USING (doc)"""
)

TOP_TERMS_BY_DF_SQL = (
    POSTINGS
    + """, per_word AS (
  SELECT word, count(*)::BIGINT AS df, sum(tf)::BIGINT AS cf FROM postings GROUP BY word
), ranked AS (
  SELECT row_number() OVER (ORDER BY df DESC, """
    + UTF16_KEY_OF_WORD
    + """) AS rank, word, df, cf FROM per_word
)
SELECT rank::INTEGER AS rank, word, df, cf FROM ranked WHERE rank <= 100"""
)

FREQUENT_TERMS_BY_DF_RATIO_SQL = (
    POSTINGS
    + """, n AS (SELECT count(DISTINCT doc) AS n FROM postings),
per_word AS (SELECT word, count(*)::BIGINT AS df FROM postings GROUP BY word)
SELECT word, df, df / n.n::DOUBLE AS ratio FROM per_word, n WHERE df >= 0.5 * n.n"""
)

RARE_TERMS_SQL = (
    POSTINGS
    + """SELECT word, max(doc) AS doc FROM postings GROUP BY word HAVING sum(tf) = 1"""
)

# Request words: distinct lower-cased tokens of each request.
REQUEST_WORDS = """, request_tokens AS (
  SELECT query_id, unnest(regexp_extract_all(query_text, '[^ \\t\\n\\r\\f]+')) AS token
  FROM term_queries
), request_words AS (
  SELECT DISTINCT query_id, """ + WORD_OF_TOKEN + """ AS word FROM request_tokens
), request_sizes AS (
  SELECT query_id, count(*) AS n_words FROM request_words GROUP BY query_id
), matches AS (
  SELECT r.query_id, p.doc, count(*) AS matched, sum(p.tf) AS score, any_value(s.n_words) AS n_words
  FROM request_words r JOIN postings p USING (word) JOIN request_sizes s USING (query_id)
  GROUP BY r.query_id, p.doc
)
"""

TERM_LOOKUP_SQL = (
    POSTINGS
    + REQUEST_WORDS
    + """, per_word AS (SELECT word, count(*) AS df, sum(tf) AS cf FROM postings GROUP BY word)
SELECT query_id, word, coalesce(df, 0)::BIGINT AS df, coalesce(cf, 0)::BIGINT AS cf
FROM request_words LEFT JOIN per_word USING (word)"""
)

CONJUNCTIVE_SEARCH_SQL = (
    POSTINGS
    + REQUEST_WORDS
    + """, ranked AS (
  SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc) AS rank,
         doc, score
  FROM matches WHERE matched = n_words
)
SELECT query_id, rank::INTEGER AS rank, doc, score::BIGINT AS score FROM ranked WHERE rank <= 10"""
)

DISJUNCTIVE_SEARCH_SQL = (
    POSTINGS
    + REQUEST_WORDS
    + """, ranked AS (
  SELECT query_id,
         row_number() OVER (PARTITION BY query_id ORDER BY matched DESC, score DESC, doc) AS rank,
         doc, matched, score
  FROM matches
)
SELECT query_id, rank::INTEGER AS rank, doc, matched::INTEGER AS matched, score::BIGINT AS score
FROM ranked WHERE rank <= 10"""
)

QUERY_TERM_COVERAGE_SQL = (
    POSTINGS
    + REQUEST_WORDS
    + """, found AS (
  SELECT query_id, count(*) AS n_found FROM request_words
  WHERE word IN (SELECT word FROM postings) GROUP BY query_id
), docs AS (
  SELECT query_id, count(*) FILTER (WHERE matched = n_words) AS n_all, count(*) AS n_any
  FROM matches GROUP BY query_id
)
SELECT q.query_id, q.user_key, coalesce(s.n_words, 0)::INTEGER AS n_words,
       coalesce(f.n_found, 0)::INTEGER AS n_found, coalesce(d.n_all, 0)::BIGINT AS n_docs_all,
       coalesce(d.n_any, 0)::BIGINT AS n_docs_any
FROM term_queries q LEFT JOIN request_sizes s USING (query_id) LEFT JOIN found f USING (query_id)
     LEFT JOIN docs d USING (query_id)"""
)

# Lines with the earliest read time of their copies, for time-based questions.
TIMED_POSTINGS = (
    "WITH"
    + CORPUS_LINES.replace(
        "SELECT DISTINCT l.line_id, l.file_id, v.doc, l.line",
        "SELECT l.line_id, any_value(l.file_id) AS file_id, any_value(v.doc) AS doc, "
        "any_value(l.line) AS line, min(l.read_at) AS read_at",
    ).replace("JOIN visible v USING (file_id)\n)", "JOIN visible v USING (file_id)\n  GROUP BY l.line_id\n)")
    + """,
tokens AS (
  SELECT doc, read_at, unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS token FROM lines
),
words AS (SELECT doc, read_at, """
    + WORD_OF_TOKEN
    + """ AS word FROM tokens)
"""
)

INDEX_CHANGE_SINCE_SQL = (
    TIMED_POSTINGS
    + """, firsts AS (SELECT word, doc, min(read_at) AS first FROM words GROUP BY word, doc)
SELECT word, count(*) FILTER (WHERE first < TIMESTAMPTZ '2026-04-05 00:00:00+00')::BIGINT AS df_before,
       count(*)::BIGINT AS df_after
FROM firsts GROUP BY word
HAVING count(*) <> count(*) FILTER (WHERE first < TIMESTAMPTZ '2026-04-05 00:00:00+00')"""
)

DAILY_VOCABULARY_GROWTH_SQL = (
    TIMED_POSTINGS
    + """, per_day AS (
  SELECT (read_at AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS n_lines,
         sum(coalesce(len(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')), 0))::BIGINT AS n_tokens
  FROM lines GROUP BY 1
), first_day AS (
  SELECT word, min((read_at AT TIME ZONE 'UTC')::DATE) AS day FROM words GROUP BY word
), new_words AS (SELECT day, count(*) AS n FROM first_day GROUP BY day)
SELECT day, n_lines, n_tokens, coalesce(n, 0)::BIGINT AS n_new_words
FROM per_day LEFT JOIN new_words USING (day)"""
)

# Java String.hashCode of ``word`` with the sign bit cleared, via its UTF-16 code units.
JAVA_HASH_OF_WORD = (
    "list_reduce(list_prepend(0::BIGINT, " + UTF16_KEY_OF_WORD + "::BIGINT[]), "
    "lambda h, u: (h * 31 + u) % 2147483648)"
)

SHARD_INDEX_SQL = (
    POSTINGS
    + "SELECT DISTINCT word, ("
    + JAVA_HASH_OF_WORD
    + " % 3)::INTEGER AS shard FROM postings"
)

DOCUMENT_FREQUENCY_BY_SHARD = (
    POSTINGS
    + """, entries AS (
  SELECT word, count(*) AS df,
         word || chr(9) || ': ' || count(*) || ' :'
              || string_agg(' (' || doc || ', ' || tf || ')', '' ORDER BY doc) AS line
  FROM postings GROUP BY word
)
"""
)

SHARD_BALANCE_SQL = (
    DOCUMENT_FREQUENCY_BY_SHARD
    + """, sized AS (
  SELECT (""" + JAVA_HASH_OF_WORD + """ % 16)::INTEGER AS shard, count(*) AS n_words,
         sum(df) AS n_postings, sum(octet_length(encode(line)) + 1) AS n_bytes
  FROM entries GROUP BY 1
)
SELECT s.shard::INTEGER AS shard, coalesce(n_words, 0)::BIGINT AS n_words,
       coalesce(n_postings, 0)::BIGINT AS n_postings, coalesce(n_bytes, 0)::BIGINT AS n_bytes
FROM range(16) r(shard) LEFT JOIN sized s ON s.shard = r.shard"""
).replace("SELECT s.shard::INTEGER", "SELECT r.shard::INTEGER")

WRITE_INDEX_SQL = (
    DOCUMENT_FREQUENCY_BY_SHARD
    + "SELECT (" + JAVA_HASH_OF_WORD + " % 3)::INTEGER AS shard, line FROM entries"
)

POSTING_LISTS_SQL = (
    POSTINGS
    + """SELECT word, count(*)::BIGINT AS df,
       list({'doc': doc, 'tf': tf} ORDER BY doc) AS postings
FROM postings GROUP BY word"""
)

SORTED_POSTINGS_SQL = (
    POSTINGS
    + """, ranked_words AS (
  SELECT word, row_number() OVER (ORDER BY """ + UTF16_KEY_OF_WORD + """) AS word_rank
  FROM (SELECT DISTINCT word FROM postings)
)
SELECT word, doc, tf, word_rank::BIGINT AS word_rank,
       row_number() OVER (PARTITION BY word ORDER BY doc)::INTEGER AS pos
FROM postings JOIN ranked_words USING (word)"""
)

DOCUMENT_NAME_SQL = """
SELECT file_id, regexp_extract(path, '[^/]*$') AS doc,
       starts_with(regexp_extract(path, '[^/]*$'), '_')
         OR starts_with(regexp_extract(path, '[^/]*$'), '.') AS hidden,
       version = max(version) OVER (PARTITION BY path) AS current
FROM corpus_files"""

TEXT_SCAN_SQL = (
    "WITH"
    + CORPUS_LINES
    + """, split_lines AS (
  SELECT line_id, file_id,
         CASE WHEN ends_with(line, chr(13)) THEN string_split(line[1:-2], chr(13))
              ELSE string_split(line, chr(13)) END AS parts
  FROM lines WHERE line IS NOT NULL
)
SELECT line_id, (generate_subscripts(parts, 1) - 1)::INTEGER AS piece, file_id,
       unnest(parts) AS text
FROM split_lines"""
)

TOKENIZE_SQL = """
WITH lines AS (SELECT DISTINCT line_id, line FROM corpus_lines),
t AS (SELECT line_id, regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS toks FROM lines)
SELECT line_id, (generate_subscripts(toks, 1) - 1)::INTEGER AS pos, unnest(toks) AS token FROM t"""

NORMALIZE_TERMS_SQL = (
    """
WITH tokens AS (
  SELECT DISTINCT unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS token FROM corpus_lines
)
SELECT token, """
    + WORD_OF_TOKEN
    + " AS word FROM tokens"
)

MERGED_DOCUMENT_NAMES_SQL = (
    "WITH"
    + CORPUS_LINES
    + """, shared AS (SELECT doc, count(*) AS n_files FROM visible GROUP BY doc HAVING count(*) >= 2)
SELECT s.doc, s.n_files::BIGINT AS n_files,
       (SELECT count(DISTINCT l.line_id) FROM corpus_lines l JOIN visible v USING (file_id)
        WHERE v.doc = s.doc)::BIGINT AS n_lines
FROM shared s"""
)

INDEX_INPUT_REPORT_SQL = (
    """
WITH f AS (
  SELECT file_id, regexp_extract(path, '[^/]*$') AS doc,
         version = max(version) OVER (PARTITION BY path) AS current
  FROM corpus_files
), files AS (
  SELECT file_id, current, starts_with(doc, '_') OR starts_with(doc, '.') AS hidden FROM f
), per_line AS (
  SELECT line_id, any_value(file_id) AS file_id, count(*) AS copies,
         bool_or(line IS NULL) AS is_null
  FROM corpus_lines GROUP BY line_id
), tagged AS (SELECT * FROM per_line LEFT JOIN files USING (file_id)),
kinds AS (
  SELECT 'unlisted_line' AS kind, count(*) FILTER (WHERE hidden IS NULL) AS n FROM tagged
  UNION ALL SELECT 'hidden_line', count(*) FILTER (WHERE hidden) FROM tagged
  UNION ALL SELECT 'superseded_line', count(*) FILTER (WHERE NOT hidden AND NOT current) FROM tagged
  UNION ALL SELECT 'null_line', count(*) FILTER (WHERE is_null) FROM tagged
  UNION ALL SELECT 'redelivered_line', count(*) FILTER (WHERE copies > 1) FROM tagged
  UNION ALL SELECT 'empty_file', count(*) FROM files
    WHERE current AND NOT hidden AND file_id NOT IN (SELECT file_id FROM corpus_lines)
)
SELECT kind, n::BIGINT AS n FROM kinds"""
)

PARSE_INDEX_LINES_SQL = (
    POSTINGS
    + """SELECT word, row_number() OVER (PARTITION BY word ORDER BY doc)::INTEGER AS pos, doc, tf
FROM postings"""
)

TABLE_INVERTED_INDEX_SQL = (
    """WITH tokens AS (
  SELECT CAST(doc_id AS VARCHAR) AS doc, unnest(regexp_extract_all(text, '[^ \\t\\n\\r\\f]+')) AS token
  FROM documents
),
words AS (SELECT doc, """
    + WORD_OF_TOKEN
    + """ AS word FROM tokens),
postings AS (SELECT word, doc, count(*)::BIGINT AS tf FROM words GROUP BY word, doc)
SELECT word, count(*)::BIGINT AS df,
       word || chr(9) || ': ' || count(*) || ' :'
            || string_agg(' (' || doc || ', ' || tf || ')', '' ORDER BY doc) AS line
FROM postings GROUP BY word"""
)

STREAMING_DAILY_COUNTS_SQL = (
    TIMED_POSTINGS
    + """SELECT (read_at AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE line IS NULL)::BIGINT AS n_null,
       sum(coalesce(len(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')), 0))::BIGINT AS n_tokens,
       count(DISTINCT doc)::BIGINT AS n_docs
FROM lines GROUP BY 1"""
)

# Words of each request in order, repeats kept, and of each line of the corpus.
REQUEST_PHRASES = """, phrases AS (
  SELECT query_id, list_transform(regexp_extract_all(query_text, '[^ \\t\\n\\r\\f]+'), lambda token: """ + WORD_OF_TOKEN + """) AS asked
  FROM term_queries
), line_words AS (
  SELECT doc, list_transform(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+'), lambda token: """ + WORD_OF_TOKEN + """) AS held
  FROM lines
), places AS (SELECT doc, held, unnest(range(1, len(held) + 1)) AS pos, unnest(held) AS word FROM line_words)"""

PHRASE_SEARCH_SQL = (
    "WITH"
    + CORPUS_LINES
    + REQUEST_PHRASES
    + """
SELECT query_id, doc, count(*)::BIGINT AS n
FROM phrases JOIN places ON asked[1] = word
WHERE len(asked) >= 2 AND held[pos:pos + len(asked) - 1] = asked
GROUP BY query_id, doc"""
)

DF_WHEN_ASKED_SQL = (
    POSTINGS
    + REQUEST_WORDS
    + """, held AS (
  SELECT doc, read_at, unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS token
  FROM corpus_lines JOIN visible USING (file_id)
), since AS (SELECT doc, """
    + WORD_OF_TOKEN
    + """ AS word, min(read_at) AS at FROM held GROUP BY ALL)
SELECT query_id, r.word, count(s.doc)::BIGINT AS df
FROM request_words r JOIN term_queries USING (query_id)
LEFT JOIN since s ON s.word = r.word AND s.at <= asked_at
GROUP BY query_id, r.word"""
)

WORDS_USED_TOGETHER_SQL = (
    POSTINGS
    + """, n AS (SELECT count(DISTINCT doc) AS n FROM postings),
common AS (SELECT word, count(*) AS df FROM postings, n GROUP BY word, n.n HAVING 10 * count(*) >= 3 * n.n),
own AS (SELECT word, df, doc, """
    + UTF16_KEY_OF_WORD
    + """ AS key FROM postings JOIN common USING (word))
SELECT a.word AS word_a, b.word AS word_b, count(*)::BIGINT AS n_docs,
       count(*) * any_value(n.n)::DOUBLE / (any_value(a.df)::DOUBLE * any_value(b.df)) AS lift
FROM own a JOIN own b ON a.doc = b.doc AND a.key < b.key, n
GROUP BY a.word, b.word HAVING 10 * count(*) >= 3 * any_value(n.n)"""
)

# A gap and a count, each in bytes of seven bits, lowest first; all bytes but a number's last have the top bit set.
CODES = (
    "list_aggregate(flatten(list_transform([gap, tf], lambda n: list_transform(range(0, 9), lambda i: "
    "CASE WHEN i > 0 AND (n >> (7 * i)) = 0 THEN '' ELSE "
    "printf('%02x', ((n >> (7 * i)) & 127) + CASE WHEN (n >> (7 * (i + 1))) > 0 THEN 128 ELSE 0 END) END))), "
    "'string_agg', '')"
)

DOCUMENT_KEYWORDS_SQL = (
    POSTINGS
    + """, totals AS (SELECT count(DISTINCT doc)::DOUBLE AS n FROM postings),
weighed AS (
  SELECT doc, word, tf, round(tf * ln(n / count(*) OVER (PARTITION BY word)), 6) AS weight FROM postings, totals
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY doc ORDER BY weight DESC, """
    + UTF16_KEY_OF_WORD
    + """) AS rank FROM weighed
)
SELECT doc, rank::INTEGER AS rank, word, tf, weight FROM ranked WHERE rank <= 10"""
)

SIMILAR_DOCUMENTS_SQL = (
    POSTINGS
    + """, lengths AS (SELECT doc, sum(tf)::DOUBLE AS len FROM postings GROUP BY doc),
totals AS (SELECT count(*)::DOUBLE AS n, avg(len) AS mean FROM lengths),
rarity AS (
  SELECT word, ln(1 + (any_value(n) - count(*) + 0.5) / (count(*) + 0.5)) AS idf FROM postings, totals GROUP BY word
), weighed AS (
  SELECT word, doc, idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len / mean)) AS weight
  FROM postings JOIN lengths USING (doc) JOIN rarity USING (word), totals
), scored AS (
  SELECT q.doc AS asked, d.doc, round(sum(weight), 6) AS score
  FROM postings q JOIN weighed d ON q.word = d.word AND q.doc <> d.doc GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY asked ORDER BY score DESC, """
    + UTF16_KEY_OF_WORD.replace("word", "doc")
    + """) AS rank FROM scored
)
SELECT asked AS doc, rank::INTEGER AS rank, doc AS similar, score FROM ranked WHERE rank <= 10"""
)

SEARCH_RESULT_LINES_SQL = (
    POSTINGS
    + REQUEST_WORDS
    + """, results AS (
  SELECT query_id, doc, row_number() OVER (PARTITION BY query_id ORDER BY matched DESC, score DESC, doc) AS rank
  FROM matches
), line_tokens AS (
  SELECT line_id, doc, unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS token FROM lines
), line_words AS (
  SELECT DISTINCT line_id, doc, """
    + WORD_OF_TOKEN
    + """ AS word FROM line_tokens
), fitting AS (
  SELECT r.query_id, r.rank, r.doc, w.line_id, count(*) AS matched
  FROM results r JOIN request_words q USING (query_id) JOIN line_words w ON w.doc = r.doc AND w.word = q.word
  WHERE r.rank <= 10 GROUP BY ALL
), best AS (
  SELECT *, row_number() OVER (PARTITION BY query_id, rank ORDER BY matched DESC, line_id) AS place FROM fitting
)
SELECT b.query_id, b.rank::INTEGER AS rank, b.doc, b.line_id, b.matched::INTEGER AS matched, l.line
FROM best b JOIN lines l USING (line_id) WHERE place = 1"""
)

BLOCKED_POSTINGS_SQL = (
    POSTINGS
    + """, docs AS (
  SELECT doc, row_number() OVER (ORDER BY key) - 1 AS number
  FROM (SELECT doc, """
    + UTF16_KEY_OF_WORD.replace("word", "doc")
    + """ AS key FROM (SELECT DISTINCT doc FROM postings))
), placed AS (
  SELECT word, number, tf, (row_number() OVER (PARTITION BY word ORDER BY number) - 1) // 128 AS block
  FROM postings JOIN docs USING (doc)
), gaps AS (
  SELECT *, number - coalesce(lag(number) OVER (PARTITION BY word, block ORDER BY number), number) AS gap FROM placed
)
SELECT word, block::INTEGER AS block, count(*)::INTEGER AS n, min(number) AS first_doc, max(number) AS last_doc,
       max(tf) AS max_tf, string_agg("""
    + CODES
    + """, '' ORDER BY number) AS codes
FROM gaps GROUP BY word, block"""
)

WRITING_SESSIONS_SQL = """
WITH lines AS (
  SELECT file_id, written_at, len(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS tokens,
         written_at < lag(written_at) OVER w + INTERVAL 6 HOUR AS goes_on
  FROM line_feed WINDOW w AS (PARTITION BY file_id ORDER BY written_at)
), numbered AS (
  SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END)
              OVER (PARTITION BY file_id ORDER BY written_at ROWS UNBOUNDED PRECEDING) AS session
  FROM lines
)
SELECT file_id, min(written_at) AS started_at, max(written_at) AS ended_at,
       count(*)::BIGINT AS n_lines, coalesce(sum(tokens), 0)::BIGINT AS n_tokens
FROM numbered GROUP BY file_id, session"""
