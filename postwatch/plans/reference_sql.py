"""Reference SQL, for DuckDB, of what the jobs return.

Each constant is an independent statement over the landed tables registered as views
under their own names (``tweets``, ``lexicon``, ...). The tests run them next to the
Spark jobs and compare the results as multisets. They restate the rules in another
engine; they are not used by the jobs.
"""

from __future__ import annotations

from postwatch.config import WATCH_LIST_A


def _words(words: list[str]) -> str:
    return "[" + ", ".join("'" + w.upper().replace("'", "''") + "'" for w in words) + "]"


WORDS_A = _words(WATCH_LIST_A)
WS = "' ' || chr(9) || chr(10) || chr(13)"

POSTS = """posts AS (
  SELECT row_number() OVER () AS rid, tweet_id AS post_id, created_at, received_at, text, lang,
         "user".screen_name AS screen_name, "user".location AS location, geo,
         entities.hashtags AS hashtag_entities, retweet_count
  FROM tweets)"""


def space_words(t: str) -> str:
    return (f"(CASE WHEN {t} IS NULL THEN NULL WHEN {t} <> '' AND rtrim({t}, ' ') = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim({t}, ' '), ' ') END)")


def mentions(t: str, words: str = WORDS_A) -> str:
    return f"coalesce(len(list_intersect(string_split_regex(upper({t}), '[^\\p{{L}}\\p{{N}}_]+'), {words})) > 0, false)"


def keywords(t: str, words: str = WORDS_A) -> str:
    tokens = f"list_transform(coalesce({space_words(t)}, []::VARCHAR[]), lambda x: replace(upper(x), '#', ''))"
    return f"list_filter({words}, lambda w: list_contains({tokens}, w))"


def key_words(t: str, words: str = WORDS_A) -> str:
    return f"array_to_string({keywords(t, words)}, ', ')"


def sentences(t: str) -> str:
    marked = f"regexp_replace({t}, '([.!?])[ \\t\\r\\n]+', '\\1' || chr(31), 'g')"
    trimmed = f"list_transform(string_split({marked}, chr(31)), lambda s: trim(s, {WS}))"
    return f"coalesce(list_filter({trimmed}, lambda s: s <> ''), []::VARCHAR[])"


def utf16_length(s: str) -> str:
    return f"length(regexp_replace({s}, '[\\x{{10000}}-\\x{{10FFFF}}]', 'xx', 'g'))"


def label(w: str) -> str:
    return (f"CASE WHEN {w} <= 0 THEN 'NOT_UNDERSTOOD' WHEN {w} < 1 THEN 'VERY_NEGATIVE' "
            f"WHEN {w} < 2 THEN 'NEGATIVE' WHEN {w} < 3 THEN 'NEUTRAL' WHEN {w} < 4 THEN 'POSITIVE' "
            f"WHEN {w} < 5 THEN 'VERY_POSITIVE' ELSE 'NOT_UNDERSTOOD' END")


def iso(ts: str) -> str:
    us = f"epoch_us({ts})"
    day = f"({us} // 86400000000)"
    of_day = f"({us} - {day} * 86400000000)"
    secs = f"({of_day} // 1000000)"
    frac = f"({of_day} % 1000000)"
    clock = (f"lpad(({secs} // 3600)::VARCHAR, 2, '0') || ':' || lpad((({secs} // 60) % 60)::VARCHAR, 2, '0')"
             f" || ':' || lpad(({secs} % 60)::VARCHAR, 2, '0')")
    fraction = (f"CASE WHEN {frac} = 0 THEN '' WHEN {frac} % 1000 = 0 THEN '.' || lpad(({frac} // 1000)::VARCHAR, 3, '0') "
                f"ELSE '.' || lpad({frac}::VARCHAR, 6, '0') END")
    return f"strftime(DATE '1970-01-01' + {day}::INTEGER, '%Y-%m-%d') || 'T' || {clock} || {fraction} || 'Z'"


# Sentence scores per post row (rid), with the lexicon classifier.
SCORED = f"""{POSTS},
sent AS (
  SELECT rid, unnest(ss) AS sentence, unnest(range(len(ss))) AS pos
  FROM (SELECT rid, {sentences('text')} AS ss FROM posts)),
tok AS (
  SELECT rid, pos, unnest(regexp_extract_all(lower(sentence), '[\\p{{L}}'']+')) AS token FROM sent),
tw AS (
  SELECT rid, pos, sum(l.weight) AS w FROM tok JOIN lexicon l ON l.word = tok.token GROUP BY rid, pos),
cls AS (
  SELECT sent.rid, sent.pos, sent.sentence, {utf16_length('sent.sentence')} AS length,
         least(greatest(2 + coalesce(tw.w, 0), 0), 4)::INTEGER AS class
  FROM sent LEFT JOIN tw ON tw.rid = sent.rid AND tw.pos = sent.pos),
agg AS (
  SELECT rid, count(*) AS n, sum(class * length) / sum(length) AS weighted, avg(class) AS average,
         arg_max(class, length * 1000000 - pos) AS main
  FROM cls GROUP BY rid),
scores AS (
  SELECT posts.*, coalesce(agg.n, 0)::INTEGER AS sentences, coalesce(agg.weighted, -1.0) AS weighted,
         coalesce(agg.average, -1.0) AS average, coalesce(agg.main, -1)::INTEGER AS main,
         {label('coalesce(agg.weighted, -1.0)')} AS sentiment
  FROM posts LEFT JOIN agg ON agg.rid = posts.rid)"""

KEPT_SENTIMENT = f"""kept AS (
  SELECT *, {key_words('text')} AS key_words FROM scores
  WHERE {mentions('text')} AND lang = 'en')"""

READ_POSTS_SQL = f"WITH {POSTS} SELECT * EXCLUDE (rid) FROM posts"
TRACK_FILTER_SQL = f"WITH {POSTS} SELECT * EXCLUDE (rid) FROM posts WHERE {mentions('text')}"
LANGUAGE_FILTER_SQL = f"WITH {POSTS} SELECT * EXCLUDE (rid) FROM posts WHERE lang = 'en'"
GEOTAGGED_FILTER_SQL = f"WITH {POSTS} SELECT * EXCLUDE (rid) FROM posts WHERE geo IS NOT NULL"
NONEMPTY_FILTER_SQL = "SELECT line_id, file_name, line_no, landed_at, line FROM tweet_lines WHERE length(line) > 0"
POST_TEXT_SQL = "SELECT text FROM tweets"
KEYWORD_STRING_SQL = f"WITH {POSTS} SELECT post_id, {key_words('text')} AS key_words FROM posts"
MATCH_KEYWORDS_SQL = f"WITH {POSTS} SELECT post_id, {keywords('text')} AS keywords FROM posts"
SINGLE_KEYWORD_FILTER_SQL = (f"WITH {POSTS}, k AS (SELECT post_id, {key_words('text')} AS key_words, text FROM posts) "
                             "SELECT * FROM k WHERE NOT contains(key_words, ',')")
HAS_KEYWORD_FILTER_SQL = (f"WITH {POSTS}, k AS (SELECT post_id, {key_words('text')} AS key_words, text FROM posts) "
                          "SELECT * FROM k WHERE key_words <> ''")
ENTITY_HASHTAGS_SQL = (f"WITH {POSTS} SELECT post_id, coalesce(list_transform(hashtag_entities, lambda e: e.text), "
                       "[]::VARCHAR[]) AS hashtags FROM posts")
ISO_TIMESTAMP_SQL = f"WITH {POSTS} SELECT post_id, {iso('created_at')} AS created_iso FROM posts"

WORDS = f"""{POSTS},
words AS (
  SELECT post_id, created_at, received_at, unnest(ws) AS word, unnest(range(len(ws)))::INTEGER AS pos
  FROM (SELECT post_id, created_at, received_at, {space_words('text')} AS ws FROM posts))"""

EXPLODE_WORDS_SQL = f"WITH {WORDS} SELECT post_id, pos, word FROM words"
HASHTAG_TOKENS_SQL = f"WITH {WORDS} SELECT post_id, pos, word AS hashtag FROM words WHERE starts_with(word, '#')"
HASHTAG_COUNTS_SQL = (f"WITH {WORDS} SELECT word AS hashtag, count(*) AS counts FROM words "
                      "WHERE starts_with(word, '#') GROUP BY word")
WORD_COUNTS_SQL = f"WITH {WORDS} SELECT word, count(*) AS total FROM words GROUP BY word"


def _sliding(time_col: str, where: str = "TRUE") -> str:
    return f"""{POSTS},
tags AS (
  SELECT {time_col} AS ts, unnest(ws) AS hashtag
  FROM (SELECT {time_col}, {space_words('text')} AS ws FROM posts WHERE {where})),
panes AS (
  SELECT hashtag, epoch_us(ts) - epoch_us(ts) % 10000000 AS pane, count(*) AS n
  FROM tags WHERE starts_with(hashtag, '#') GROUP BY ALL),
win AS (
  SELECT end_us, hashtag, sum(n) AS counts
  FROM (SELECT unnest(range(pane + 10000000, pane + 300000001, 10000000)) AS end_us, hashtag, n FROM panes)
  GROUP BY ALL),
sliding AS (SELECT to_timestamp(end_us // 1000000) AS window_end, hashtag, counts FROM win),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY counts DESC, hashtag ASC)::INTEGER AS rank
  FROM sliding)"""


SLIDING_COUNTS_SQL = f"WITH {_sliding('created_at')} SELECT window_end, hashtag, counts FROM sliding"
SLIDING_COUNTS_ARRIVAL_SQL = f"WITH {_sliding('received_at')} SELECT window_end, hashtag, counts FROM sliding"
RANK_HASHTAGS_SQL = f"WITH {_sliding('created_at')} SELECT window_end, hashtag, counts, rank FROM ranked"
TOP_HASHTAGS_SQL = f"WITH {_sliding('created_at')} SELECT window_end, hashtag, counts, rank FROM ranked WHERE rank <= 10"
TRENDING_HASHTAGS_SQL = (f"WITH {_sliding('created_at', mentions('text'))} "
                         "SELECT hashtag AS popular_hashtag_name, counts, window_end, rank FROM ranked")
HASHTAG_RANK_SUMMARY_SQL = (
    f"WITH {_sliding('created_at', mentions('text'))} "
    "SELECT hashtag AS popular_hashtag_name, count(*) AS windows, count(*) FILTER (WHERE rank <= 10) AS top10_windows, "
    "min(rank)::INTEGER AS best_rank, max(counts) AS max_counts, min(window_end) AS first_window_end, "
    "max(window_end) AS last_window_end FROM ranked GROUP BY hashtag")

BATCH_COUNTS_SQL = """WITH b AS (
  SELECT epoch_us(received_at) - epoch_us(received_at) % 10000000 AS s, count(*) AS n FROM tweets GROUP BY 1),
r AS (SELECT unnest(range(min(s), max(s) + 1, 10000000)) AS s FROM b)
SELECT to_timestamp(r.s // 1000000) AS batch_start, coalesce(b.n, 0) AS posts FROM r LEFT JOIN b ON b.s = r.s"""

PREVIEW_SQL = """WITH b AS (
  SELECT to_timestamp((epoch_us(received_at) - epoch_us(received_at) % 10000000) // 1000000) AS batch_start,
         tweet_id AS post_id, received_at, text,
         row_number() OVER (PARTITION BY epoch_us(received_at) - epoch_us(received_at) % 10000000
                            ORDER BY received_at, tweet_id)::INTEGER AS rank
  FROM tweets)
SELECT batch_start, rank, post_id, received_at, text FROM b WHERE rank <= 10"""

SPLIT_SENTENCES_SQL = f"WITH {SCORED} SELECT p.post_id, c.pos::INTEGER AS pos, c.sentence, c.length::INTEGER AS length FROM cls c JOIN posts p USING (rid)"
SENTENCE_TOKENS_SQL = (f"WITH {SCORED} SELECT p.post_id, c.pos::INTEGER AS pos, "
                       "regexp_extract_all(lower(c.sentence), '[\\p{L}'']+') AS tokens FROM cls c JOIN posts p USING (rid)")
CLASSIFY_LEXICON_SQL = (f"WITH {SCORED} SELECT p.post_id, c.pos::INTEGER AS pos, c.length::INTEGER AS length, c.class "
                        "FROM cls c JOIN posts p USING (rid)")
POST_SCORES_SQL = f"WITH {SCORED} SELECT post_id, sentences, weighted, average, main, sentiment FROM scores"
WEIGHTED_SENTIMENT_SQL = f"WITH {SCORED} SELECT post_id, weighted FROM scores"
AVERAGE_SENTIMENT_SQL = f"WITH {SCORED} SELECT post_id, average FROM scores"
MAIN_SENTIMENT_SQL = f"WITH {SCORED} SELECT post_id, main FROM scores"
SENTIMENT_LABEL_SQL = f"WITH {SCORED} SELECT post_id, weighted, sentiment FROM scores"
DETECT_SENTIMENT_SQL = f"WITH {SCORED} SELECT post_id, sentiment FROM scores"
TEXT_SENTIMENT_SQL = f"WITH {SCORED} SELECT text, sentiment FROM scores"
SENTIMENT_ROWS_SQL = (f"WITH {SCORED} SELECT {key_words('text')} AS key_words, sentiment, screen_name AS user_name, "
                      "location, text AS tweet FROM scores")

_KEYWORD_SENTIMENT_BODY = (f"WITH {SCORED}, {KEPT_SENTIMENT} "
                           "SELECT key_words, sentiment, screen_name AS user_name, location, text AS tweet FROM kept "
                           "WHERE key_words <> '' AND NOT contains(key_words, ',')")
KEYWORD_SENTIMENT_SQL = _KEYWORD_SENTIMENT_BODY
GEOTAGGED_KEYWORD_SENTIMENT_SQL = _KEYWORD_SENTIMENT_BODY + " AND geo IS NOT NULL"
INSERT_APPEND_SQL = f"SELECT * FROM ({_KEYWORD_SENTIMENT_BODY}) UNION ALL SELECT * FROM ({_KEYWORD_SENTIMENT_BODY})"
INSERT_OVERWRITE_SQL = _KEYWORD_SENTIMENT_BODY + " AND NOT (received_at < TIMESTAMPTZ '2024-03-05 00:00:00+00')"
COIN_SENTIMENT_SUMMARY_SQL = (f"WITH {SCORED}, {KEPT_SENTIMENT} SELECT key_words, sentiment, count(*) AS posts FROM kept "
                              "WHERE key_words <> '' AND NOT contains(key_words, ',') GROUP BY ALL")
COIN_SENTIMENT_HOURLY_SQL = (
    f"WITH {SCORED}, {KEPT_SENTIMENT} "
    "SELECT to_timestamp((epoch_us(created_at) - epoch_us(created_at) % 3600000000) // 1000000) AS hour_start, "
    "key_words, sentiment, count(*) AS posts FROM kept "
    "WHERE key_words <> '' AND NOT contains(key_words, ',') GROUP BY ALL")
KEYWORD_COUNTS_SQL = (f"WITH {POSTS}, k AS (SELECT {keywords('text')} AS kw FROM posts), "
                      "hits AS (SELECT unnest(kw) AS word, len(kw) AS n FROM k), "
                      f"w AS (SELECT unnest({WORDS_A}) AS word) "
                      "SELECT w.word, count(hits.word) AS posts, count(hits.word) FILTER (WHERE hits.n = 1) AS only_posts "
                      "FROM w LEFT JOIN hits USING (word) GROUP BY w.word")

WATCH_LIST_MATCH_LARGE_SQL = f"""WITH {POSTS},
words AS (SELECT DISTINCT upper(word) AS word FROM watch_words WHERE list_name = 'C'),
pieces AS (SELECT post_id, received_at, unnest(list_distinct(string_split_regex(upper(text), '[^\\p{{L}}\\p{{N}}_]+'))) AS word
           FROM posts)
SELECT pieces.post_id, pieces.received_at, pieces.word FROM pieces JOIN words USING (word)"""

SLIDING_COUNTS_ZEROS_SQL = f"""WITH {_sliding('created_at', mentions('text'))},
firsts AS (SELECT hashtag, min(epoch_us(ts)) AS f FROM tags WHERE starts_with(hashtag, '#') GROUP BY hashtag),
ends AS (SELECT unnest(range(epoch_us(TIMESTAMPTZ '2024-03-05 00:00:10+00'),
                             epoch_us(TIMESTAMPTZ '2024-03-05 00:10:00+00') + 1, 10000000)) AS e),
grid AS (SELECT ends.e, firsts.hashtag FROM ends JOIN firsts ON firsts.f < ends.e)
SELECT to_timestamp(grid.e // 1000000) AS window_end, grid.hashtag, coalesce(win.counts, 0) AS counts
FROM grid LEFT JOIN win ON win.end_us = grid.e AND win.hashtag = grid.hashtag"""

HASHTAG_WINDOW_DISTINCT_SQL = f"""WITH {_sliding('created_at', mentions('text'))}
SELECT window_end, count(*) AS distinct_hashtags FROM sliding GROUP BY window_end"""

LATEST_POSTS_SQL = f"""WITH {POSTS}, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at DESC, retweet_count DESC) AS r FROM posts)
SELECT * EXCLUDE (rid, r) FROM ranked WHERE r = 1"""

_LINES = f"""l AS (
  SELECT line_id, file_name, line_no, line, trim(line, {WS}) AS t FROM tweet_lines WHERE length(line) > 0),
j AS (
  SELECT *, (starts_with(t, '{{') AND ends_with(t, '}}')) AS one_object,
         CASE WHEN starts_with(t, '{{') AND ends_with(t, '}}') AND json_valid(t) THEN t END AS o
  FROM l),
v AS (
  SELECT *, json_type(o, '$.id') AS id_t, json_type(o, '$.text') AS text_t,
         CASE WHEN json_type(o, '$.created_at') = 'VARCHAR' THEN json_extract_string(o, '$.created_at') END AS cs
  FROM j),
w AS (
  SELECT *, CASE WHEN regexp_full_match(cs, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?Z')
                 THEN try_cast(cs AS TIMESTAMPTZ) END AS created
  FROM v),
r AS (
  SELECT *, CASE WHEN NOT one_object THEN 'not a single JSON object'
                 WHEN o IS NULL THEN 'malformed JSON'
                 WHEN id_t IS NULL THEN 'id missing'
                 WHEN id_t NOT IN ('BIGINT', 'UBIGINT') OR try_cast(json_extract(o, '$.id') AS BIGINT) IS NULL
                   THEN 'id is not a JSON integer'
                 WHEN text_t IS NULL THEN 'text missing'
                 WHEN text_t <> 'VARCHAR' THEN 'text is not a JSON string'
                 WHEN created IS NULL THEN 'created_at missing or not yyyy-MM-ddTHH:mm:ss[.f]Z' END AS reason
  FROM w)"""


def _json_string(path: str) -> str:
    return f"CASE WHEN json_type(o, '{path}') = 'VARCHAR' THEN json_extract_string(o, '{path}') END"


_NUMBER = "IN ('BIGINT', 'UBIGINT', 'DOUBLE')"

INVALID_TWEET_LINES_SQL = f"WITH {_LINES} SELECT line_id, file_name, line_no, line, reason FROM r WHERE reason IS NOT NULL"
INGEST_TWEET_LINES_SQL = f"""WITH {_LINES}
SELECT line_id, json_extract(o, '$.id')::BIGINT AS post_id, created AS created_at,
       json_extract_string(o, '$.text') AS text, {_json_string('$.lang')} AS lang,
       {_json_string('$.user.screen_name')} AS screen_name, {_json_string('$.user.location')} AS location,
       CASE WHEN json_type(o, '$.geo.latitude') {_NUMBER} AND json_type(o, '$.geo.longitude') {_NUMBER}
            THEN {{'latitude': json_extract(o, '$.geo.latitude')::DOUBLE,
                  'longitude': json_extract(o, '$.geo.longitude')::DOUBLE}} END AS geo,
       CASE WHEN json_type(o, '$.entities.hashtags') = 'ARRAY'
            THEN from_json(json_extract(o, '$.entities.hashtags'), '[{{"text": "VARCHAR"}}]') END AS hashtag_entities,
       CASE WHEN json_type(o, '$.retweet_count') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(json_extract(o, '$.retweet_count') AS INTEGER) END AS retweet_count
FROM r WHERE reason IS NULL"""
