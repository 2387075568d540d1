"""Independent DuckDB SQL implementations of the `posts` queries, used as a test reference."""


def _mentions_keywords_sql(keywords: str) -> str:
    boundary = r"[^\p{L}\p{N}]"
    return f"regexp_matches(text, '(^|{boundary})(?i:{keywords})({boundary}|$)')"


def _words(text_expr: str) -> str:
    return rf"lower(unnest(regexp_extract_all({text_expr}, '[\p{{L}}\p{{N}}]+')))"


def _json_integer_sql(path: str) -> str:
    return f"""CASE WHEN json_type(doc, '{path}') IN ('BIGINT', 'UBIGINT')
                    THEN try_cast(doc ->> '{path}' AS BIGINT) END"""


_KEYWORDS = ("covid19", "covid-19", "coronavirus", "pandemic")
_KEYWORD_PREDICATE = _mentions_keywords_sql("|".join(_KEYWORDS))

LABELLED_POSTS_CTE = f"""
WITH sentence_words AS (
    SELECT seq, {_words("regexp_extract(text, '^[^.!?]*')")} AS word FROM posts
), tones AS (
    SELECT seq, sum(weight) AS tone FROM sentence_words JOIN sentiment_lexicon USING (word)
    GROUP BY ALL
), labelled AS (
    SELECT * REPLACE (make_timestamp(epoch_us(created_at)) AS created_at,
                      make_timestamp(epoch_us(received_at)) AS received_at),
           place.country AS country,
           CASE WHEN trim(coalesce(text, ''), ' ' || chr(9) || chr(10) || chr(13)) = '' THEN 5
                ELSE least(greatest(2 + coalesce(tone, 0), 0), 4) END::INTEGER AS cls,
           ['Very Negative', 'Negative', 'Neutral', 'Positive', 'Very Positive', 'None'][cls + 1]
               AS label
    FROM posts LEFT JOIN tones USING (seq)
), tracked AS (
    SELECT * FROM labelled WHERE place IS NOT NULL AND lang = 'en' AND {_KEYWORD_PREDICATE}
)
"""

_FEED_CTE = rf"""
WITH feed AS (
    SELECT seq, {_json_integer_sql("$.id")} AS post_id, {_json_integer_sql("$.user.id")} AS author_id,
           CASE WHEN regexp_full_match(doc ->> '$.created_at', '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
                THEN try_strptime(doc ->> '$.created_at', '%Y-%m-%dT%H:%M:%SZ') END AS created_at,
           doc ->> '$.text' AS text, doc ->> '$.lang' AS lang,
           coalesce(json_type(doc, '$.place') = 'OBJECT', false) AS has_place,
           doc ->> '$.place.country' AS country, {_json_integer_sql("$.delete.id")} AS deleted_id
    FROM (SELECT seq, CASE WHEN json_valid(line) THEN line ELSE 'null' END AS doc FROM post_feed)
)
"""

KEYWORD_FILTER = f"SELECT seq, post_id, text FROM posts WHERE {_KEYWORD_PREDICATE}"

HAS_PLACE_FILTER = """
SELECT seq, post_id, place.country AS country, place.town AS town FROM posts WHERE place IS NOT NULL
"""

LANGUAGE_FILTER = "SELECT seq, post_id, text FROM posts WHERE lang = 'en'"

COUNTRY_PROJECTION = f"{LABELLED_POSTS_CTE} SELECT seq, country, cls, text FROM tracked"

POST_FEED_INGEST = (
    f"{_FEED_CTE} SELECT * EXCLUDE (deleted_id) FROM feed WHERE post_id IS NOT NULL"
)

POST_STORE_MERGE = f"""{_FEED_CTE}
SELECT post_id, seq AS last_seq, text, lang, country FROM feed
WHERE post_id IS NOT NULL
  AND post_id NOT IN (SELECT deleted_id FROM feed WHERE post_id IS NULL AND deleted_id IS NOT NULL)
QUALIFY seq = max(seq) OVER (PARTITION BY post_id)
"""

TRACKED_POSTS_STREAM = (
    f"{LABELLED_POSTS_CTE} SELECT seq, post_id, country, text FROM tracked"
)

POST_SENTIMENT_LABELS = (
    f"{LABELLED_POSTS_CTE} SELECT seq, post_id, cls, label FROM labelled"
)

SENTIMENT_JOB = f"""{LABELLED_POSTS_CTE}
SELECT country, cls, coalesce(country, 'null') || cls AS country_key, label, count(*) AS post_count
FROM tracked GROUP BY ALL
"""

FEED_SENTIMENT_JOB = f"""{_FEED_CTE}, posts AS (
    SELECT seq, text, lang, created_at, created_at AS received_at,
           CASE WHEN has_place THEN struct_pack(country) END AS place
    FROM feed WHERE post_id IS NOT NULL
)
SELECT * FROM ({SENTIMENT_JOB})
"""

TRENDING_HASHTAGS_JOB = rf"""
WITH counts AS (
    SELECT post_day, lower(tag) AS hashtag, count(DISTINCT author_id) AS authors
    FROM (SELECT make_timestamp(epoch_us(created_at))::DATE AS post_day, author_id,
                 unnest(regexp_extract_all(' ' || text, '[^\pL\pN_]#([\pL\pN_]+)', 1)) AS tag
          FROM posts WHERE author_id IS NOT NULL AND created_at IS NOT NULL AND {_KEYWORD_PREDICATE})
    GROUP BY ALL
), compared AS (
    SELECT today.*, coalesce(earlier.authors, 0) AS previous_authors
    FROM counts today LEFT JOIN counts earlier
        ON earlier.hashtag = today.hashtag AND earlier.post_day = today.post_day - 1
)
SELECT post_day, (row_number() OVER rising)::INTEGER AS rank, hashtag, authors, previous_authors
FROM compared WHERE authors > previous_authors
WINDOW rising AS (PARTITION BY post_day ORDER BY authors - previous_authors DESC, hashtag)
QUALIFY rank <= 10
"""

SENTIMENT_COUNTS_LATEST = f"""{LABELLED_POSTS_CTE}
SELECT country, cls, coalesce(country, 'null') || cls AS country_key, label,
       count(*) FILTER (cls < 5) AS post_count
FROM labelled WHERE place IS NOT NULL GROUP BY ALL
"""

SENTIMENT_COUNTS_PER_EVENT = f"""{LABELLED_POSTS_CTE}
SELECT seq, country, cls, label,
       row_number() OVER (PARTITION BY country, cls ORDER BY seq) AS post_count
FROM tracked
"""

POST_STREAM_PREVIEW = f"""{LABELLED_POSTS_CTE}
SELECT received_at::DATE AS batch_day,
       (row_number() OVER (PARTITION BY received_at::DATE ORDER BY seq))::INTEGER AS row_no,
       seq, country, cls, text
FROM tracked QUALIFY row_no <= 10
"""

SLIDING_COUNTRY_SENTIMENT = f"""{LABELLED_POSTS_CTE}
SELECT country, time_bucket(INTERVAL 6 HOUR, created_at) - to_hours(hours_back) AS window_start,
       count(*) AS post_count, avg(cls) AS mean_cls
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM tracked WHERE created_at IS NOT NULL)
GROUP BY ALL
"""

SENTIMENT_BY_AUTHOR_AGE = f"""{LABELLED_POSTS_CTE}, authors AS (
    SELECT DISTINCT ON (member_id) member_id AS author_id, age FROM members
    ORDER BY member_id, name NULLS FIRST, age NULLS FIRST
)
SELECT (floor(age / 10) * 10)::INTEGER AS age_band, cls, count(*) AS post_count
FROM tracked LEFT JOIN authors USING (author_id) GROUP BY ALL
"""

COUNTRY_SENTIMENT_PROFILE = f"""{LABELLED_POSTS_CTE}
SELECT country, count(*) FILTER (cls = 0) AS very_negative, count(*) FILTER (cls = 1) AS negative,
       count(*) FILTER (cls = 2) AS neutral, count(*) FILTER (cls = 3) AS positive,
       count(*) FILTER (cls = 4) AS very_positive, count(*) AS post_count, avg(cls) AS mean_cls,
       (rank() OVER (ORDER BY sum(cls)::DOUBLE / count(*) DESC))::INTEGER AS mood_rank
FROM tracked GROUP BY country
"""

_POSTS_PER_KEYWORD_SQL = " UNION ALL ".join(
    f"SELECT *, '{keyword}' AS keyword FROM labelled WHERE {_mentions_keywords_sql(keyword)}"
    for keyword in _KEYWORDS
)

KEYWORD_DAILY_SENTIMENT = f"""{LABELLED_POSTS_CTE}, daily AS (
    SELECT keyword, created_at::DATE AS post_day, count(*) AS post_count, avg(cls) AS mean_cls
    FROM ({_POSTS_PER_KEYWORD_SQL}) WHERE lang = 'en' AND created_at IS NOT NULL GROUP BY ALL
)
SELECT today.*, yesterday.mean_cls AS previous_mean_cls
FROM daily today LEFT JOIN daily yesterday
  ON yesterday.keyword = today.keyword AND yesterday.post_day = today.post_day - 1
"""

COUNTRY_TOP_TONE_WORDS = f"""{LABELLED_POSTS_CTE}, counts AS (
    SELECT country, if(weight > 0, 'positive', 'negative') AS tone, word, count(*) AS occurrences
    FROM tracked JOIN sentence_words USING (seq) JOIN sentiment_lexicon USING (word)
    WHERE weight <> 0 GROUP BY 1, 2, 3
)
SELECT country, tone,
       (row_number() OVER (PARTITION BY country, tone ORDER BY occurrences DESC, word))::INTEGER
           AS rank,
       word, occurrences
FROM counts QUALIFY rank <= 10
"""

LEARNED_WORD_WEIGHTS = f"""
WITH sentence_words AS (
    SELECT DISTINCT sentence_id, cls, {_words("text")} AS word
    FROM rated_sentences WHERE fold = 'train' AND cls BETWEEN 0 AND 4
)
SELECT word, count(*) AS sentence_count, avg(cls - 2) AS learned_weight, weight AS lexicon_weight
FROM sentence_words LEFT JOIN sentiment_lexicon USING (word)
GROUP BY word, weight HAVING count(*) >= 5
"""
