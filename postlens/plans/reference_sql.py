"""Reference SQL for DuckDB, used to test the Spark jobs of this package.

Each constant computes one job's result with DuckDB over the same tables,
registered as views under their table names. The SQL derives everything from
the raw JSON with DuckDB's own parser and regular-expression engine, and
labels sentiment by joining tokens to the lexicon rather than by inlining
it, so the two engines share no code.
"""

# Regular-expression pieces (RE2 syntax): ASCII white space, a run of
# non-white-space, a token, and a sentence end.
_WS = r"[ \t\n\x0B\f\r]"
_NON_WS = r"[^ \t\n\x0B\f\r]"
_TOKEN = r"[\p{L}\p{N}_]+"
_SENTENCE_END = r"[.!?]+([ \t\n\x0B\f\r]|$)"

# Weekday and month names in calendar order.
_WEEKDAYS = "['sun','mon','tue','wed','thu','fri','sat']"
_MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"

_EVENT_TIME = (r"^([A-Za-z]{3}) ([A-Za-z]{3}) ([0-9]{1,2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) "
               r"([+-])([0-9]{2})([0-9]{2}) ([0-9]{4})$")

DECODED_MESSAGES_SQL = f"""
WITH raw AS (
  SELECT "partition", "offset", "timestamp" AS arrival,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value))
                   AND json_type(decode(value)::JSON) = 'OBJECT'
              THEN decode(value)::JSON END AS j
  FROM topic_messages
)
SELECT "partition", "offset", arrival,
       json_extract_string(j, '$.created_at') AS created_at,
       json_extract_string(j, '$.id_str') AS id_str,
       json_extract_string(j, '$.text') AS text,
       CASE WHEN json_type(j, '$.entities.hashtags') = 'ARRAY'
            THEN list_transform(CAST(json_extract(j, '$.entities.hashtags') AS JSON[]),
                                lambda h: json_extract_string(h, '$.text')) END AS hashtags,
       CASE WHEN json_type(j, '$.coordinates.coordinates') = 'ARRAY'
            THEN CAST(json_extract(j, '$.coordinates.coordinates') AS DOUBLE[]) END AS coordinates,
       json_extract_string(j, '$.coordinates.type') AS coordinates_type,
       json_extract_string(j, '$.user.screen_name') AS screen_name,
       json_extract_string(j, '$.user.location') AS user_location
FROM raw
"""


def _event_time(col: str) -> str:
    parts = f"string_split({col}, ' ')"
    wd, mon = f"lower({parts}[1])", f"lower({parts}[2])"
    day, hms, off, year = (f"{parts}[{i}]" for i in (3, 4, 5, 6))
    h, mi, sec = (f"TRY_CAST(string_split({hms}, ':')[{i}] AS INT)" for i in (1, 2, 3))
    oh, om = f"TRY_CAST(substr({off}, 2, 2) AS INT)", f"TRY_CAST(substr({off}, 4, 2) AS INT)"
    month = f"list_position({_MONTHS}, {mon})"
    date = (f"TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST({year} AS INT), {month}, "
            f"TRY_CAST({day} AS INT)) AS DATE)")
    secs = (f"(epoch({date})::BIGINT + {h} * 3600 + {mi} * 60 + {sec}"
            f" - (CASE WHEN substr({off}, 1, 1) = '-' THEN -1 ELSE 1 END) * ({oh} * 3600 + {om} * 60))")
    valid = (f"(regexp_full_match(coalesce({col}, ''), '{_EVENT_TIME}') "
             f"AND {month} IS NOT NULL AND {date} IS NOT NULL "
             f"AND dayofweek({date}) + 1 = list_position({_WEEKDAYS}, {wd}) "
             f"AND {h} < 24 AND {mi} < 60 AND {sec} < 60 AND {oh} < 24 AND {om} < 60)")
    return f"(CASE WHEN {valid} THEN make_timestamp({secs} * 1000000) END)"


def _strip_urls(col: str) -> str:
    return (f"regexp_replace(regexp_replace({col}, 'https?://{_NON_WS}+', '', 'g'), "
            f"'www\\.{_NON_WS}+', '', 'g')")


def _squeeze(col: str) -> str:
    return (f"regexp_replace(regexp_replace({col}, '{_WS}+', ' ', 'g'), "
            f"'^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')")


ENRICHED_POSTS_SQL = f"""
WITH decoded AS ({DECODED_MESSAGES_SQL}),
cleaned AS (
  SELECT *, {_squeeze(_strip_urls('text'))} AS clean_text FROM decoded
),
first_sentence AS (
  SELECT "partition", "offset",
         list_filter(list_transform(regexp_split_to_array(clean_text, '{_SENTENCE_END}'),
                                    lambda s: list_transform(regexp_extract_all(s, '{_TOKEN}'), lambda t: lower(t))),
                     lambda l: len(l) > 0)[1] AS toks
  FROM cleaned
),
tokens AS (
  SELECT "partition", "offset", unnest(toks) AS tok, generate_subscripts(toks, 1) AS i
  FROM first_sentence WHERE toks IS NOT NULL
),
weighted AS (
  SELECT t."partition", t."offset", t.i, coalesce(lx.weight, 0) AS w,
         coalesce(lx.negator, false) AS neg
  FROM tokens t LEFT JOIN sentiment_lexicon lx ON lx.term = t.tok
),
signed AS (
  SELECT "partition", "offset",
         CASE WHEN lag(neg) OVER (PARTITION BY "partition", "offset" ORDER BY i) THEN -w ELSE w END AS sw
  FROM weighted
),
scores AS (
  SELECT "partition", "offset", sum(sw) AS score FROM signed GROUP BY ALL
)
SELECT c."partition", c."offset", c.arrival, c.id_str AS id, c.clean_text AS text,
       {_event_time('c.created_at')} AS "timestamp",
       CASE WHEN c.coordinates IS NOT NULL
            THEN struct_pack(longitude := c.coordinates[1], latitude := c.coordinates[2]) END AS location,
       c.hashtags, c.screen_name AS username, c.user_location,
       CASE WHEN s.score > 0 THEN 'positive' WHEN s.score < 0 THEN 'negative' ELSE 'neutral' END AS sentiment
FROM cleaned c LEFT JOIN scores s ON s."partition" = c."partition" AND s."offset" = c."offset"
"""

POSTS_SQL = f"""
SELECT * FROM ({ENRICHED_POSTS_SQL}) WHERE id IS NOT NULL AND text IS NOT NULL
"""


def _with_posts(body: str) -> str:
    return f"WITH posts AS ({POSTS_SQL})\n{body}"


def _keyword_match(words: list) -> str:
    lits = ", ".join(f"lower('{w}')" for w in words)
    return (f"len(list_intersect(list_transform(regexp_extract_all(text, '{_TOKEN}'), lambda t: lower(t)), "
            f"[{lits}])) > 0")


_SCORE = "CASE sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END"
_DAY = "date_trunc('day', \"timestamp\"::TIMESTAMP)"
_HOUR = "date_trunc('hour', \"timestamp\"::TIMESTAMP)"
_TAGS = ("list_distinct(list_filter(list_transform(hashtags, lambda h: lower(h)), "
         "lambda h: h IS NOT NULL AND h <> ''))")

MESSAGE_DECODE_SQL = f"""
SELECT "partition", "offset", created_at, id_str, text,
       CASE WHEN hashtags_json IS NOT NULL THEN hashtags_json END AS hashtags,
       coordinates, coordinates_type, screen_name, user_location
FROM (
  SELECT d.*, CASE WHEN json_type(j, '$.entities.hashtags') = 'ARRAY' THEN
           list_transform(CAST(json_extract(j, '$.entities.hashtags') AS JSON[]),
             lambda h: struct_pack(indices := CAST(json_extract(h, '$.indices') AS BIGINT[]),
                              text := json_extract_string(h, '$.text'))) END AS hashtags_json
  FROM ({DECODED_MESSAGES_SQL}) d
  JOIN (SELECT "partition", "offset",
               CASE WHEN value IS NOT NULL AND json_valid(decode(value))
                         AND json_type(decode(value)::JSON) = 'OBJECT'
                    THEN decode(value)::JSON END AS j
        FROM topic_messages) r USING ("partition", "offset")
)
"""

AUTHOR_FIELDS_SQL = f"""
SELECT "partition", "offset", id_str AS id, screen_name AS username, user_location
FROM ({DECODED_MESSAGES_SQL})
"""

GEO_POINT_SQL = f"""
SELECT "partition", "offset",
       CASE WHEN coordinates IS NOT NULL
            THEN struct_pack(longitude := coordinates[1], latitude := coordinates[2]) END AS location
FROM ({DECODED_MESSAGES_SQL})
"""

STRIP_URLS_SQL = f"""
SELECT "partition", "offset", {_strip_urls('text')} AS text FROM ({DECODED_MESSAGES_SQL})
"""

SQUEEZE_WHITESPACE_SQL = f"""
SELECT "partition", "offset", {_squeeze('text')} AS text FROM ({DECODED_MESSAGES_SQL})
"""

PARSE_EVENT_TIME_SQL = f"""
SELECT "partition", "offset", created_at, {_event_time('created_at')} AS "timestamp"
FROM ({DECODED_MESSAGES_SQL})
"""

EXTRACT_HASHTAGS_SQL = f"""
SELECT "partition", "offset", hashtags FROM ({DECODED_MESSAGES_SQL})
"""

COERCE_HASHTAGS_SQL = f"""
SELECT "partition", "offset", coalesce(list_filter(hashtags, lambda h: h IS NOT NULL), []::VARCHAR[]) AS hashtags
FROM ({DECODED_MESSAGES_SQL})
"""

RENDER_TIMESTAMP_SQL = f"""
SELECT "partition", "offset", strftime({_event_time('created_at')}, '%Y-%m-%d %H:%M:%S') || '.0' AS timestamp_text
FROM ({DECODED_MESSAGES_SQL})
"""

SENTIMENT_CLASSIFY_SQL = f"""
SELECT "partition", "offset", sentiment FROM ({ENRICHED_POSTS_SQL})
"""

STORABLE_FILTER_SQL = f"""
SELECT "partition", "offset", id, text, "timestamp", username, sentiment FROM ({POSTS_SQL})
"""

KEYWORD_SEARCH_SQL = _with_posts(f"""
SELECT "partition", "offset", id, text, "timestamp", sentiment FROM posts
WHERE {_keyword_match(['Flood', 'road'])}
""")

MAP_POINTS_SQL = _with_posts("""
SELECT "partition", "offset", id, text, "timestamp", sentiment,
       location.longitude AS longitude, location.latitude AS latitude
FROM posts
WHERE location.longitude IS NOT NULL AND location.latitude IS NOT NULL
  AND location.longitude BETWEEN -97.9 AND -97.6 AND location.latitude BETWEEN 30.1 AND 30.4
""")

TIME_RANGE_SQL = _with_posts("""
SELECT "partition", "offset", id, "timestamp", sentiment FROM posts
WHERE "timestamp" >= TIMESTAMP '2026-05-08 00:00:00' AND "timestamp" < TIMESTAMP '2026-05-10 00:00:00'
""")

TREND_HOURLY_SQL = _with_posts(f"""
SELECT {_HOUR} AS bucket, count(*) AS n FROM posts WHERE "timestamp" IS NOT NULL GROUP BY 1
""")

TREND_DAILY_SQL = _with_posts(f"""
SELECT {_DAY} AS bucket, count(*) AS n FROM posts WHERE "timestamp" IS NOT NULL GROUP BY 1
""")

SENTIMENT_TREND_SQL = _with_posts(f"""
SELECT {_DAY} AS bucket, sentiment, count(*) AS n FROM posts WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
""")

SENTIMENT_GAUGE_SQL = _with_posts(f"""
SELECT count(*) AS n, avg({_SCORE})::DOUBLE AS avg_score FROM posts
""")

SENTIMENT_GAUGE_DAILY_SQL = _with_posts(f"""
SELECT {_DAY} AS bucket, count(*) AS n, avg({_SCORE})::DOUBLE AS avg_score
FROM posts WHERE "timestamp" IS NOT NULL GROUP BY 1
""")

KEYWORD_SENTIMENT_DAILY_SQL = _with_posts(f"""
SELECT {_DAY} AS bucket, sentiment, count(*) AS n FROM posts
WHERE "timestamp" IS NOT NULL AND {_keyword_match(['flood'])} GROUP BY 1, 2
""")

KEYWORD_TREND_HOURLY_SQL = _with_posts(f"""
SELECT {_HOUR} AS bucket, count(*) AS n FROM posts
WHERE "timestamp" IS NOT NULL AND {_keyword_match(['shelter'])} GROUP BY 1
""")

TOP_HASHTAGS_SQL = _with_posts(f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, tag) AS INT) AS rank, tag, n FROM (
  SELECT tag, count(*) AS n FROM (SELECT unnest({_TAGS}) AS tag FROM posts) GROUP BY tag
) ORDER BY n DESC, tag LIMIT 20
""")

HASHTAG_DAILY_COUNTS_SQL = _with_posts(f"""
SELECT bucket, tag, count(*) AS n FROM (
  SELECT {_DAY} AS bucket, unnest({_TAGS}) AS tag FROM posts WHERE "timestamp" IS NOT NULL
) GROUP BY 1, 2
""")

HASHTAG_SENTIMENT_DAILY_SQL = _with_posts(f"""
SELECT bucket, tag, sentiment, count(*) AS n FROM (
  SELECT {_DAY} AS bucket, sentiment, unnest({_TAGS}) AS tag FROM posts WHERE "timestamp" IS NOT NULL
) GROUP BY 1, 2, 3
""")

HASHTAG_SENTIMENT_GAUGE_SQL = _with_posts(f"""
SELECT tag, count(*) AS n, avg({_SCORE})::DOUBLE AS avg_score FROM (
  SELECT sentiment, unnest({_TAGS}) AS tag FROM posts
) GROUP BY tag
""")

HASHTAG_COOCCURRENCE_SQL = _with_posts(f"""
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n
FROM (SELECT "partition", "offset", unnest({_TAGS}) AS tag FROM posts) a
JOIN (SELECT "partition", "offset", unnest({_TAGS}) AS tag FROM posts) b
  ON a."partition" = b."partition" AND a."offset" = b."offset" AND a.tag < b.tag
GROUP BY 1, 2
""")

AUTHOR_POST_COUNTS_SQL = _with_posts("""
SELECT username, count(*) AS n,
       count(*) FILTER (WHERE location.longitude IS NOT NULL AND location.latitude IS NOT NULL) AS n_geo,
       min("timestamp") AS first_event, max("timestamp") AS last_event
FROM posts WHERE username IS NOT NULL GROUP BY username
""")

AUTHOR_SENTIMENT_GAUGE_SQL = _with_posts(f"""
SELECT username, count(*) AS n, avg({_SCORE})::DOUBLE AS avg_score
FROM posts WHERE username IS NOT NULL GROUP BY username
""")

USER_SESSIONS_SQL = _with_posts("""
, timed AS (
  SELECT username, "timestamp"::TIMESTAMP AS t FROM posts
  WHERE username IS NOT NULL AND "timestamp" IS NOT NULL
), marked AS (
  SELECT username, t,
         CASE WHEN t - lag(t) OVER (PARTITION BY username ORDER BY t) < INTERVAL 30 MINUTE
              THEN 0 ELSE 1 END AS starts
  FROM timed
), numbered AS (
  SELECT username, t,
         sum(starts) OVER (PARTITION BY username ORDER BY t ROWS UNBOUNDED PRECEDING) AS session_no
  FROM marked
)
SELECT username, min(t) AS session_start, max(t) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS n
FROM numbered GROUP BY username, session_no
""")

MAP_GRID_COUNTS_SQL = _with_posts(f"""
SELECT floor(round(location.longitude * 1000000) / 10000)::BIGINT AS cell_lon,
       floor(round(location.latitude * 1000000) / 10000)::BIGINT AS cell_lat,
       count(*) AS n, avg({_SCORE})::DOUBLE AS avg_score
FROM posts WHERE location.longitude IS NOT NULL AND location.latitude IS NOT NULL
GROUP BY 1, 2
""")

VIEWPORT_POINTS_BATCH_SQL = _with_posts("""
SELECT v.viewport_id, p."partition", p."offset", p.id,
       p.location.longitude AS longitude, p.location.latitude AS latitude
FROM posts p JOIN map_viewports v ON
  p.location.longitude IS NOT NULL AND p.location.latitude IS NOT NULL
  AND (v.south IS NULL OR p.location.latitude >= v.south)
  AND (v.north IS NULL OR p.location.latitude <= v.north)
  AND (v.south IS NULL OR v.north IS NULL OR v.south <= v.north)
  AND (CASE WHEN v.west IS NOT NULL AND v.east IS NOT NULL AND v.west > v.east
            THEN p.location.longitude >= v.west OR p.location.longitude <= v.east
            ELSE (v.west IS NULL OR p.location.longitude >= v.west)
             AND (v.east IS NULL OR p.location.longitude <= v.east) END)
""")

DUPLICATE_POST_REPORT_SQL = _with_posts("""
SELECT id, count(*) AS copies, min(arrival) AS first_arrival, max(arrival) AS last_arrival
FROM posts GROUP BY id HAVING count(*) >= 2
""")

LATE_ROW_REPORT_SQL = f"""
WITH timed AS (
  SELECT arrival, {_event_time('created_at')} AS event_time FROM ({DECODED_MESSAGES_SQL})
)
SELECT date_trunc('day', event_time) AS bucket, count(*) AS n,
       count(*) FILTER (WHERE epoch(arrival) - epoch(event_time) > 3600) AS n_late
FROM timed WHERE event_time IS NOT NULL GROUP BY 1
"""

_STORED_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.0$"

STORED_TREND_HOURLY_SQL = f"""
SELECT date_trunc('hour', t) AS bucket, count(*) AS n_docs, count(DISTINCT id) AS n_ids
FROM (SELECT id, CASE WHEN regexp_full_match("timestamp", '{_STORED_TIME}')
                      THEN TRY_CAST(substr("timestamp", 1, 19) AS TIMESTAMP) END AS t
      FROM stored_posts)
WHERE t IS NOT NULL GROUP BY 1
"""

STORED_SENTIMENT_GAUGE_SQL = """
SELECT count(*) AS n_docs, count(DISTINCT id) AS n_ids,
       avg(CASE sentiment.label WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END)::DOUBLE AS avg_score
FROM stored_posts
"""

STORE_DUPLICATE_REPORT_SQL = """
SELECT id, count(*) AS copies,
       min(epoch_ms(TRY_CAST(created_at AS BIGINT))) AS first_written,
       max(epoch_ms(TRY_CAST(created_at AS BIGINT))) AS last_written
FROM stored_posts GROUP BY id HAVING count(*) >= 2
"""

SENTIMENT_NORMALIZE_SQL = """
SELECT id_str, CASE WHEN error IS NULL AND sentiment[1] IN ('positive', 'negative')
                    THEN sentiment[1] ELSE 'neutral' END AS label
FROM model_annotations
"""

SAVED_SEARCH_BATCH_SQL = f"""
WITH reqs AS (
  SELECT request_id, coalesce(lower(trim(match_mode)), 'any') AS mode,
         list_distinct(list_transform(regexp_extract_all(coalesce(keywords, ''), '{_TOKEN}'), lambda t: lower(t))) AS kw
  FROM search_requests
),
docs AS (
  SELECT id, lower(text) AS low,
         list_transform(regexp_extract_all(text, '{_TOKEN}'), lambda t: lower(t)) AS toks
  FROM stored_posts
)
SELECT DISTINCT r.request_id, d.id
FROM reqs r JOIN docs d ON len(r.kw) > 0 AND (
     (r.mode = 'any' AND len(list_intersect(r.kw, d.toks)) > 0)
  OR (r.mode = 'all' AND len(list_filter(r.kw, lambda k: NOT list_contains(d.toks, k))) = 0)
  OR (r.mode = 'substring' AND len(list_filter(r.kw, lambda k: contains(d.low, k))) > 0))
"""

HASHTAG_BURSTS_SQL = _with_posts(f"""
, counts AS (
  SELECT bucket, tag, count(*) AS n FROM (
    SELECT {_HOUR} AS bucket, unnest({_TAGS}) AS tag FROM posts WHERE "timestamp" IS NOT NULL
  ) GROUP BY 1, 2
), rising AS (
  SELECT c.bucket, c.tag, c.n, coalesce(sum(b.n), 0)::BIGINT AS n_before
  FROM counts c LEFT JOIN counts b
    ON b.tag = c.tag AND b.bucket < c.bucket AND b.bucket >= c.bucket - INTERVAL 24 HOUR
  GROUP BY ALL
)
SELECT bucket, row_number() OVER (PARTITION BY bucket ORDER BY 24 * n - n_before DESC, n DESC, tag)::INT
         AS rank, tag, n, n_before, n - n_before / 24.0::DOUBLE AS rise
FROM rising WHERE 24 * n > n_before QUALIFY rank <= 10
""")

STORE_APPLY_DELETIONS_SQL = """
SELECT * FROM stored_posts
WHERE id NOT IN (SELECT post_id FROM deletion_notices WHERE post_id IS NOT NULL)
"""
