"""DuckDB SQL stating what the batch queries return, over views named like the input tables.

These statements are an independent, single-machine formulation of the same rules
(JSON field typing, trimming, token splitting, UTF-16 lengths), used by the test
suite to check the Spark plans. They are composed from shared common-table
expressions; each public constant is one complete query.
"""

from __future__ import annotations


def _lower(expr: str) -> str:
    """Full Unicode lowercasing in DuckDB: its ``lower`` maps one code point to one, so the
    dotted capital I (to i + combining dot) and the word-final capital sigma (to final
    sigma) are rewritten around it."""
    return (
        f"regexp_replace(lower(replace({expr}, '\u0130', 'i\u0307')), "
        "'(\\p{L})\u03c3([^\\p{L}]|$)', '\\1\u03c2\\2', 'g')"
    )

# Distinct fetches, their listing children, parsed posts and valid posts.
_POSTS = r"""
fetches AS (
  SELECT DISTINCT fetch_id, feed_url, fetched_at, received_at, http_status, error, body
  FROM feed_fetches),
listing AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body)
                      AND json_type(body, '$.data.children') = 'ARRAY'
                 THEN json_extract(body, '$.data.children') END AS kids
  FROM fetches),
children AS (
  SELECT fetch_id, feed_url, fetched_at, (pos - 1)::INTEGER AS post_pos, kid
  FROM (SELECT fetch_id, feed_url, fetched_at,
               unnest(json_extract(kids, '$[*]')) AS kid,
               generate_subscripts(json_extract(kids, '$[*]'), 1) AS pos
        FROM listing WHERE kids IS NOT NULL)),
assessed AS (
  SELECT fetch_id, feed_url, fetched_at, post_pos,
         coalesce(json_type(kid, '$.data.title') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
              AND json_type(kid, '$.data.selftext') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'),
                  false) AS is_post,
         json_extract_string(kid, '$.data.title') AS title,
         json_extract_string(kid, '$.data.selftext') AS selftext,
         CASE WHEN json_type(kid, '$.data.id') = 'VARCHAR'
              THEN json_extract_string(kid, '$.data.id') END AS post_id
  FROM children),
posts AS (SELECT * EXCLUDE (is_post) FROM assessed WHERE is_post),
valid AS (
  SELECT * FROM posts
  WHERE title IS NOT NULL AND title <> '' AND selftext IS NOT NULL
    AND regexp_matches(selftext, '[^\x00-\x20]')),
lengths AS (
  SELECT *,
         (length(title) + length(regexp_replace(title, '[^\x{10000}-\x{10FFFF}]', '', 'g')))::BIGINT AS title_chars,
         (length(selftext) + length(regexp_replace(selftext, '[^\x{10000}-\x{10FFFF}]', '', 'g')))::BIGINT
           AS selftext_chars
  FROM valid),
tokens AS (
  SELECT DISTINCT fetch_id, post_pos, feed_url, fetched_at, token
  FROM (SELECT fetch_id, post_pos, feed_url, fetched_at,
               unnest(regexp_split_to_array(""" + _lower("title || ' ' || selftext") + r""", '[\t\n\x0B\f\r ]+')) AS token
        FROM valid)
  WHERE token <> '')"""

# The tagged dictionary of directory 'main'.
_DICTIONARY = r"""
scanned AS (
  SELECT line_id, file_name,
         regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS entity_name
  FROM dictionary_lines WHERE dir_name = 'main'),
scanned_ok AS (SELECT * FROM scanned WHERE entity_name <> '' AND NOT starts_with(entity_name, '#')),
tagged AS (
  SELECT s.line_id, s.file_name, coalesce(k.entity_type, 'Person') AS entity_type, s.entity_name
  FROM scanned_ok s LEFT JOIN entity_kinds k ON k.file_name = s.file_name),
tagged_parent AS (
  SELECT t.line_id, t.file_name, t.entity_type, k.parent_type, t.entity_name
  FROM tagged t LEFT JOIN entity_kinds k ON k.entity_type = t.entity_type),
dict AS (
  SELECT line_id, entity_type, parent_type, entity_name FROM tagged_parent
  WHERE file_name IN (SELECT file_name FROM entity_kinds WHERE file_name IS NOT NULL))"""

_MENTIONS = r"""
mentions AS (
  SELECT t.fetch_id, t.post_pos, t.feed_url, t.fetched_at, d.line_id, d.entity_type, d.entity_name
  FROM tokens t JOIN dict d ON t.token = """ + _lower("d.entity_name") + r"""),
counts AS (
  SELECT entity_type, entity_name, count(*)::BIGINT AS mentions FROM mentions GROUP BY ALL)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip("\n") for p in parts) + "\n"


_ALL = _with(_POSTS, _DICTIONARY, _MENTIONS)

POSTS_PARSE_SQL = _with(_POSTS) + "SELECT fetch_id, post_pos, feed_url, fetched_at, title, selftext FROM posts"

VALID_POSTS_SQL = _with(_POSTS) + "SELECT fetch_id, post_pos, feed_url, fetched_at, title, selftext FROM valid"

POST_TOKENS_SQL = _with(_POSTS) + "SELECT fetch_id, post_pos, token FROM tokens"

POST_LENGTHS_SQL = (
    _with(_POSTS)
    + """SELECT fetch_id, post_pos, title_chars, selftext_chars, title_chars + selftext_chars AS chars,
       (SELECT count(*) FROM tokens t WHERE t.fetch_id = l.fetch_id AND t.post_pos = l.post_pos)::BIGINT
         AS tokens
FROM lengths l"""
)

POST_LENGTH_HISTOGRAM_SQL = (
    _with(_POSTS)
    + """SELECT (1::BIGINT << (bit_length(bin(title_chars + selftext_chars)) // 8 - 1)) AS bucket_start,
       count(*)::BIGINT AS posts
FROM lengths GROUP BY ALL"""
)

DICTIONARY_SCAN_SQL = _with(_DICTIONARY) + "SELECT line_id, file_name, entity_name FROM scanned_ok"

DICTIONARY_TAG_SQL = (
    _with(_DICTIONARY) + "SELECT line_id, file_name, entity_type, parent_type, entity_name FROM tagged_parent"
)

DICTIONARY_SQL = _with(_DICTIONARY) + "SELECT line_id, entity_type, parent_type, entity_name FROM dict"

MENTIONS_SQL = _ALL + "SELECT fetch_id, post_pos, line_id, entity_type, entity_name FROM mentions"

ENTITY_COUNTS_SQL = _ALL + "SELECT entity_type, entity_name, mentions FROM counts"

ENTITY_TYPE_COUNTS_SQL = (
    _ALL
    + """SELECT entity_type, sum(mentions)::BIGINT AS mentions FROM counts GROUP BY ALL
UNION ALL SELECT 'total', coalesce(sum(mentions), 0)::BIGINT FROM counts"""
)

ENTITY_TYPE_SUMMARY_SQL = (
    _ALL
    + """SELECT 0 AS type_order, 'total' AS entity_type, coalesce(sum(mentions), 0)::BIGINT AS mentions FROM counts
UNION ALL
SELECT k.report_order, k.entity_type, coalesce(sum(c.mentions), 0)::BIGINT
FROM entity_kinds k LEFT JOIN counts c ON c.entity_type = k.entity_type GROUP BY ALL"""
)

ENTITY_RANKING_SQL = (
    _ALL
    + """SELECT row_number() OVER (ORDER BY mentions DESC, entity_type, entity_name)::INTEGER AS rank_no,
       entity_type, entity_name, mentions
FROM counts"""
)

ENTITY_TOP_K_SQL = f"SELECT * FROM ({ENTITY_RANKING_SQL}) WHERE rank_no <= 10"

ENTITY_LABELS_SQL = (
    _ALL
    + """SELECT entity_type, entity_name, mentions,
       '[' || entity_type || '] ' || entity_name AS short_label,
       '[' || entity_type || '] ' || entity_name || ': ' || mentions || ' apariciones' AS report_label,
       '[Type=' || entity_type || '] ' || entity_name || ': ' || mentions || ' apariciones' AS full_label
FROM counts"""
)

ENTITY_COUNTS_DEDUP_DICTIONARY_SQL = (
    _with(_POSTS, _DICTIONARY)
    + """SELECT d.entity_type, d.entity_name, count(*)::BIGINT AS mentions
FROM tokens t JOIN (SELECT DISTINCT entity_type, entity_name FROM dict) d ON t.token = """
    + _lower("d.entity_name")
    + """
GROUP BY ALL"""
)

ENTITY_COUNTS_BY_FEED_SQL = (
    _ALL + "SELECT feed_url, entity_type, entity_name, count(*)::BIGINT AS mentions FROM mentions GROUP BY ALL"
)

ENTITY_COUNTS_DAILY_SQL = (
    _ALL
    + """SELECT (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_date, entity_type, entity_name,
       count(*)::BIGINT AS mentions
FROM mentions GROUP BY ALL"""
)

ENTITY_SHARE_BY_TYPE_SQL = (
    _ALL
    + """SELECT entity_type, entity_name, mentions,
       (sum(mentions) OVER (PARTITION BY entity_type))::BIGINT AS type_mentions,
       mentions / sum(mentions) OVER (PARTITION BY entity_type) AS share
FROM counts"""
)

ENTITY_COOCCURRENCE_SQL = (
    _ALL
    + """, ents AS (SELECT DISTINCT fetch_id, post_pos, entity_type, entity_name FROM mentions)
SELECT a.entity_type AS type_a, a.entity_name AS name_a, b.entity_type AS type_b, b.entity_name AS name_b,
       count(*)::BIGINT AS posts
FROM ents a JOIN ents b ON a.fetch_id = b.fetch_id AND a.post_pos = b.post_pos
 AND (a.entity_type < b.entity_type OR (a.entity_type = b.entity_type AND a.entity_name < b.entity_name))
GROUP BY ALL"""
)

FEED_STATS_SQL = (
    _with(_POSTS)
    + """SELECT count(*) FILTER (WHERE body IS NOT NULL)::BIGINT AS feeds_success,
       count(*) FILTER (WHERE body IS NULL)::BIGINT AS feeds_failed
FROM fetches"""
)

POST_STATS_SQL = (
    _with(_POSTS)
    + """SELECT (SELECT count(*) FROM posts)::BIGINT AS posts_success,
       ((SELECT count(*) FROM posts) - (SELECT count(*) FROM valid))::BIGINT AS posts_filtered"""
)

AVG_POST_LENGTH_SQL = (
    _with(_POSTS)
    + """SELECT coalesce(sum(title_chars + selftext_chars) // nullif(count(*), 0), 0)::BIGINT AS avg_chars
FROM lengths"""
)

PROCESSING_STATS_SQL = (
    _with(_POSTS)
    + """SELECT (SELECT count(*) FROM fetches WHERE body IS NOT NULL)::BIGINT AS feeds_success,
       (SELECT count(*) FROM fetches WHERE body IS NULL)::BIGINT AS feeds_failed,
       (SELECT count(*) FROM posts)::BIGINT AS posts_success,
       (SELECT count(*) FROM fetches WHERE body IS NULL)::BIGINT AS posts_failed,
       ((SELECT count(*) FROM posts) - (SELECT count(*) FROM valid))::BIGINT AS posts_filtered,
       (SELECT coalesce(sum(title_chars + selftext_chars) // nullif(count(*), 0), 0) FROM lengths)::BIGINT
         AS avg_chars"""
)

AVG_POST_LENGTH_BY_FEED_SQL = (
    _with(_POSTS)
    + """SELECT feed_url, count(*)::BIGINT AS valid_posts,
       (sum(title_chars + selftext_chars) // count(*))::BIGINT AS avg_chars
FROM lengths GROUP BY ALL"""
)

FEED_HEALTH_SQL = (
    _with(_POSTS)
    + """SELECT f.feed_url, count(*)::BIGINT AS fetches,
       count(*) FILTER (WHERE body IS NULL)::BIGINT AS failed,
       count(*) FILTER (WHERE body IS NOT NULL AND kids IS NULL)::BIGINT AS invalid_feeds,
       coalesce(sum(p.n), 0)::BIGINT AS posts_parsed,
       coalesce(sum(v.n), 0)::BIGINT AS posts_valid,
       coalesce(sum(c.n), 0)::BIGINT - coalesce(sum(p.n), 0)::BIGINT AS invalid_posts,
       max(fetched_at) FILTER (WHERE body IS NOT NULL) AS last_success_at
FROM listing f
LEFT JOIN (SELECT fetch_id, count(*) n FROM posts GROUP BY ALL) p USING (fetch_id)
LEFT JOIN (SELECT fetch_id, count(*) n FROM valid GROUP BY ALL) v USING (fetch_id)
LEFT JOIN (SELECT fetch_id, count(*) n FROM children GROUP BY ALL) c USING (fetch_id)
GROUP BY ALL"""
)

FETCH_LOG_QUALITY_SQL = (
    _with(_POSTS)
    + """, day_rows AS (
  SELECT (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_date, count(*)::BIGINT AS log_rows
  FROM feed_fetches GROUP BY ALL),
day_fetches AS (
  SELECT (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_date, count(*)::BIGINT AS fetches,
         count(*) FILTER (WHERE received_at - fetched_at > INTERVAL 1 HOUR)::BIGINT AS late_fetches,
         count(*) FILTER (WHERE received_at - fetched_at > INTERVAL 72 HOUR)::BIGINT AS very_late_fetches,
         count(*) FILTER (WHERE body IS NULL)::BIGINT AS failed_fetches,
         count(*) FILTER (WHERE body IS NOT NULL AND kids IS NULL)::BIGINT AS invalid_feeds
  FROM listing GROUP BY ALL)
SELECT fetch_date, log_rows, fetches, log_rows - fetches AS duplicate_rows, late_fetches, very_late_fetches,
       failed_fetches, invalid_feeds
FROM day_rows JOIN day_fetches USING (fetch_date)"""
)

FEEDS_FAILING_LATEST_SQL = (
    _with(_POSTS)
    + """, ordered AS (
  SELECT *, row_number() OVER (PARTITION BY feed_url ORDER BY fetched_at DESC, fetch_id DESC) AS back
  FROM fetches),
last_ok AS (SELECT feed_url, min(back) AS ok_back FROM ordered WHERE body IS NOT NULL GROUP BY ALL)
SELECT o.feed_url, o.fetch_id, o.fetched_at, o.http_status, o.error,
       (coalesce(l.ok_back, (SELECT max(back) + 1 FROM ordered o2 WHERE o2.feed_url = o.feed_url)) - 1)::BIGINT
         AS failures_in_row
FROM ordered o LEFT JOIN last_ok l USING (feed_url)
WHERE o.back = 1 AND o.body IS NULL"""
)

TOKEN_DOCUMENT_FREQUENCY_SQL = _with(_POSTS) + "SELECT token, count(*)::BIGINT AS posts FROM tokens GROUP BY ALL"

TOKEN_TOP_K_SQL = (
    _with(_POSTS)
    + """SELECT * FROM (
  SELECT row_number() OVER (ORDER BY count(*) DESC, token)::INTEGER AS rank_no, token, count(*)::BIGINT AS posts
  FROM tokens GROUP BY token) WHERE rank_no <= 100"""
)

# Subscription lists: scanned elements, validated entries, the current upload per list.
_SUBSCRIPTIONS = r"""
sub_files AS (
  SELECT *, coalesce(CASE WHEN json_valid(content) THEN json_type(content) = 'ARRAY'
                          AND regexp_matches(content, '\][ \t\n\r]*$') END, false) AS ok
  FROM subscription_files),
elements AS (
  SELECT file_id, file_name, (pos - 1)::INTEGER AS sub_pos, el
  FROM (SELECT file_id, file_name, unnest(items) AS el, generate_subscripts(items, 1) AS pos
        FROM (SELECT file_id, file_name, CASE WHEN ok THEN json_extract(content, '$[*]') END AS items
              FROM sub_files) WHERE items IS NOT NULL)),
scanned_subs AS (
  SELECT file_id, file_name, sub_pos,
         CASE WHEN json_type(el, '$.name') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
              THEN json_extract_string(el, '$.name') END AS name,
         CASE WHEN json_type(el, '$.url') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
              THEN json_extract_string(el, '$.url') END AS url
  FROM elements),
trimmed_subs AS (
  SELECT file_id, file_name, sub_pos,
         regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS feed_name,
         regexp_replace(url, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS url
  FROM scanned_subs),
validated AS (SELECT * FROM trimmed_subs WHERE feed_name <> '' AND url <> ''),
current_upload AS (
  SELECT file_id FROM (
    SELECT file_id, row_number() OVER (PARTITION BY file_name ORDER BY uploaded_at DESC, file_id DESC) AS rn
    FROM subscription_files) WHERE rn = 1),
latest_subs AS (SELECT * FROM validated WHERE file_id IN (SELECT file_id FROM current_upload)),
latest_fetch AS (
  SELECT feed_url, fetch_id, body FROM (
    SELECT *, row_number() OVER (PARTITION BY feed_url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM fetches) WHERE rn = 1),
resolved AS (
  SELECT v.file_id, v.sub_pos, v.feed_name, v.url, l.fetch_id, l.body, l.body IS NOT NULL AS ok
  FROM validated v LEFT JOIN latest_fetch l ON l.feed_url = v.url)"""

_EVERYTHING = _with(_POSTS, _DICTIONARY, _MENTIONS, _SUBSCRIPTIONS)
_WITH_SUBS = _with(_POSTS, _SUBSCRIPTIONS)

SUBSCRIPTIONS_SCAN_SQL = _WITH_SUBS + "SELECT file_id, file_name, sub_pos, name, url FROM scanned_subs"

SUBSCRIPTIONS_VALIDATE_SQL = _WITH_SUBS + "SELECT file_id, sub_pos, feed_name, url FROM validated"

SUBSCRIPTIONS_LATEST_SQL = _WITH_SUBS + "SELECT file_name, file_id, sub_pos, feed_name, url FROM latest_subs"

FEED_SUBSCRIBER_COUNTS_SQL = (
    _WITH_SUBS
    + """SELECT url, count(DISTINCT file_name)::BIGINT AS subscribers, count(*)::BIGINT AS listings,
       count(DISTINCT feed_name)::BIGINT AS names
FROM latest_subs GROUP BY ALL"""
)

SUBSCRIPTIONS_UNFETCHED_SQL = (
    _WITH_SUBS
    + """SELECT url, count(DISTINCT file_name)::BIGINT AS subscribers FROM latest_subs
WHERE url NOT IN (SELECT feed_url FROM feed_fetches) GROUP BY ALL"""
)

FEEDS_RESOLVE_SQL = _WITH_SUBS + "SELECT file_id, sub_pos, feed_name, url, fetch_id, body, ok FROM resolved"

_PER_FETCH = r"""
per_fetch AS (
  SELECT f.fetch_id, f.body IS NOT NULL AS has_body, coalesce(p.n, 0) AS parsed, coalesce(v.n, 0) AS valid_n,
         coalesce(v.chars, 0) AS chars
  FROM listing f
  LEFT JOIN (SELECT fetch_id, count(*) AS n FROM posts GROUP BY ALL) p USING (fetch_id)
  LEFT JOIN (SELECT fetch_id, count(*) AS n, sum(title_chars + selftext_chars) AS chars
             FROM lengths GROUP BY ALL) v USING (fetch_id))"""

PROCESSING_STATS_BY_FILE_SQL = (
    _with(_POSTS, _SUBSCRIPTIONS, _PER_FETCH)
    + """SELECT r.file_id,
       count(*) FILTER (WHERE r.ok)::BIGINT AS feeds_success,
       count(*) FILTER (WHERE NOT r.ok)::BIGINT AS feeds_failed,
       coalesce(sum(parsed), 0)::BIGINT AS posts_success,
       count(*) FILTER (WHERE NOT r.ok)::BIGINT AS posts_failed,
       (coalesce(sum(parsed), 0) - coalesce(sum(valid_n), 0))::BIGINT AS posts_filtered,
       coalesce(sum(chars) // nullif(sum(valid_n), 0), 0)::BIGINT AS avg_chars
FROM resolved r LEFT JOIN per_fetch USING (fetch_id) GROUP BY r.file_id"""
)

FEED_ENTITY_REPORT_SQL = (
    _EVERYTHING
    + """, per_fetch_entities AS (
  SELECT fetch_id, entity_type, entity_name, count(*) AS n FROM mentions GROUP BY ALL),
per_file AS (
  SELECT r.file_id, e.entity_type, e.entity_name, sum(e.n)::BIGINT AS mentions
  FROM resolved r JOIN per_fetch_entities e USING (fetch_id) GROUP BY ALL)
SELECT file_id, rank_no, entity_type, entity_name, mentions FROM (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY mentions DESC, entity_type, entity_name)::INTEGER
           AS rank_no
  FROM per_file) WHERE rank_no <= 10"""
)

POSTS_INGEST_SQL = (
    _with(_POSTS) + "SELECT fetch_id, post_pos, feed_url, fetched_at, post_id, title, selftext FROM valid"
)

POSTS_MERGE_SQL = (
    _with(_POSTS)
    + """SELECT post_id, fetch_id, post_pos, feed_url, fetched_at, title, selftext, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC, fetch_id DESC, post_pos) AS rn,
         (count(*) OVER (PARTITION BY post_id))::BIGINT AS copies
  FROM posts WHERE post_id IS NOT NULL) WHERE rn = 1"""
)

INGEST_ISSUES_SQL = (
    _WITH_SUBS
    + """SELECT 'subscriptions' AS stage, 'invalid_json' AS reason, file_id AS source_id, file_name AS subject,
       NULL::INTEGER AS pos FROM sub_files WHERE NOT ok
UNION ALL
SELECT 'subscriptions', 'malformed_subscription', file_id, file_name, sub_pos FROM trimmed_subs
WHERE NOT coalesce(feed_name <> '' AND url <> '', false)
UNION ALL
SELECT 'fetch', 'download_failed', fetch_id, feed_url, NULL FROM fetches WHERE body IS NULL
UNION ALL
SELECT 'parse', 'invalid_feed', fetch_id, feed_url, NULL FROM listing WHERE body IS NOT NULL AND kids IS NULL
UNION ALL
SELECT 'parse', 'invalid_post', fetch_id, feed_url, post_pos FROM assessed WHERE NOT is_post"""
)

DICTIONARY_ISSUES_SQL = (
    _with(_DICTIONARY)
    + """, keyed AS (SELECT entity_type, entity_name, """
    + _lower("entity_name")
    + r""" AS name_key FROM dict),
spellings AS (SELECT entity_type, name_key, entity_name, count(*) AS n FROM keyed GROUP BY ALL),
per_key AS (
  SELECT entity_type, name_key, sum(n)::BIGINT AS lines, count(*) AS spellings, max(n) AS max_repeat
  FROM spellings GROUP BY ALL)
SELECT 'repeated' AS issue, entity_type, name_key, lines FROM per_key WHERE max_repeat > 1
UNION ALL SELECT 'case_variants', entity_type, name_key, lines FROM per_key WHERE spellings >= 2
UNION ALL SELECT 'unmatchable', entity_type, name_key, lines FROM per_key
  WHERE regexp_matches(name_key, '[\t\n\x0B\f\r ]')
UNION ALL SELECT 'multi_type', NULL, name_key, sum(lines)::BIGINT FROM per_key GROUP BY name_key HAVING count(*) >= 2"""
)

ENTITY_TYPE_COUNTS_BY_FEED_SQL = (
    _ALL
    + """SELECT f.feed_url, k.entity_type, coalesce(m.n, 0)::BIGINT AS mentions
FROM (SELECT DISTINCT feed_url FROM valid) f CROSS JOIN entity_kinds k
LEFT JOIN (SELECT feed_url, entity_type, count(*) AS n FROM mentions GROUP BY ALL) m
  ON m.feed_url = f.feed_url AND m.entity_type = k.entity_type"""
)

FEED_ENTITY_COVERAGE_SQL = (
    _ALL
    + """SELECT v.feed_url, count(*)::BIGINT AS valid_posts, count(m.fetch_id)::BIGINT AS posts_with_entity,
       count(m.fetch_id) / count(*) AS share
FROM valid v LEFT JOIN (SELECT DISTINCT fetch_id, post_pos FROM mentions) m USING (fetch_id, post_pos)
GROUP BY v.feed_url"""
)

ENTITY_FIRST_SEEN_SQL = (
    _ALL
    + """SELECT entity_type, entity_name, min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at,
       count(DISTINCT (fetched_at AT TIME ZONE 'UTC')::DATE)::BIGINT AS days_seen
FROM mentions GROUP BY ALL"""
)

ENTITY_TOP_K_BY_FEED_SQL = (
    _ALL
    + """SELECT feed_url, rank_no, entity_type, entity_name, mentions FROM (
  SELECT *, row_number() OVER (PARTITION BY feed_url ORDER BY mentions DESC, entity_type, entity_name)::INTEGER
           AS rank_no
  FROM (SELECT feed_url, entity_type, entity_name, count(*)::BIGINT AS mentions FROM mentions GROUP BY ALL))
WHERE rank_no <= 10"""
)

ENTITY_TYPE_ROLLUP_SQL = (
    _ALL
    + """, own AS (
  SELECT k.entity_type, k.parent_type, coalesce(sum(c.mentions), 0)::BIGINT AS own_mentions
  FROM entity_kinds k LEFT JOIN counts c USING (entity_type) GROUP BY ALL),
closure AS (
  WITH RECURSIVE up(child, ancestor) AS (
    SELECT entity_type, entity_type FROM entity_kinds
    UNION SELECT up.child, k.parent_type FROM up JOIN entity_kinds k ON k.entity_type = up.ancestor
    WHERE k.parent_type IS NOT NULL)
  SELECT * FROM up)
SELECT o.entity_type, o.own_mentions,
       (SELECT sum(o2.own_mentions) FROM closure c JOIN own o2 ON o2.entity_type = c.child
        WHERE c.ancestor = o.entity_type)::BIGINT AS rollup_mentions
FROM own o"""
)

FETCH_AND_PARSE_ISSUES_SQL = (
    _with(_POSTS)
    + """SELECT 'fetch' AS stage, 'download_failed' AS reason, fetch_id AS source_id, feed_url AS subject,
       NULL::INTEGER AS pos FROM fetches WHERE body IS NULL
UNION ALL
SELECT 'parse', 'invalid_feed', fetch_id, feed_url, NULL FROM listing WHERE body IS NOT NULL AND kids IS NULL
UNION ALL
SELECT 'parse', 'invalid_post', fetch_id, feed_url, post_pos FROM assessed WHERE NOT is_post"""
)

DISTINCT_FETCHES_SQL = (
    "SELECT DISTINCT fetch_id, feed_url, fetched_at, received_at, http_status, error, body FROM feed_fetches"
)

# Hourly mentions of fetches received at most 72 hours after they were fetched.
ENTITY_COUNTS_HOURLY_SQL = (
    _ALL
    + """SELECT time_bucket(INTERVAL 1 HOUR, m.fetched_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, m.fetched_at) + INTERVAL 1 HOUR AS window_end,
       entity_type, entity_name, count(*)::BIGINT AS mentions
FROM mentions m JOIN fetches f USING (fetch_id)
WHERE f.received_at <= f.fetched_at + INTERVAL 72 HOUR
GROUP BY ALL"""
)

# Capitalized words missing from the dictionary (min_posts 10).
ENTITY_CANDIDATES_SQL = (
    _with(_POSTS, _DICTIONARY)
    + r""", pieces AS (
  SELECT DISTINCT fetch_id, post_pos, piece
  FROM (SELECT fetch_id, post_pos,
               unnest(regexp_split_to_array(title || ' ' || selftext, '[\t\n\x0B\f\r ]+')) AS piece
        FROM valid)
  WHERE piece <> ''),
per_post AS (
  SELECT fetch_id, post_pos, """
    + _lower("piece")
    + r""" AS token, bool_or(regexp_matches(piece, '^\p{Lu}')) AS cap
  FROM pieces GROUP BY ALL)
SELECT token, count(*)::BIGINT AS posts, count(*) FILTER (WHERE cap)::BIGINT AS capitalized_posts
FROM per_post
WHERE token NOT IN (SELECT """
    + _lower("entity_name")
    + r""" FROM dict)
GROUP BY token
HAVING count(*) FILTER (WHERE cap) >= 10 AND 2 * count(*) FILTER (WHERE cap) > count(*)"""
)

# Query name -> reference SQL.
BY_QUERY = {
    "posts_parse": POSTS_PARSE_SQL,
    "posts_filter_empty": VALID_POSTS_SQL,
    "posts_tokenize": POST_TOKENS_SQL,
    "post_lengths": POST_LENGTHS_SQL,
    "post_length_histogram": POST_LENGTH_HISTOGRAM_SQL,
    "dictionary_scan": DICTIONARY_SCAN_SQL,
    "dictionary_tag": DICTIONARY_TAG_SQL,
    "dictionary_union": DICTIONARY_SQL,
    "entities_detect": MENTIONS_SQL,
    "entity_counts": ENTITY_COUNTS_SQL,
    "entity_type_counts": ENTITY_TYPE_COUNTS_SQL,
    "entity_type_summary": ENTITY_TYPE_SUMMARY_SQL,
    "entity_ranking": ENTITY_RANKING_SQL,
    "entity_top_k": ENTITY_TOP_K_SQL,
    "entity_labels": ENTITY_LABELS_SQL,
    "entity_counts_dedup_dictionary": ENTITY_COUNTS_DEDUP_DICTIONARY_SQL,
    "entity_counts_by_feed": ENTITY_COUNTS_BY_FEED_SQL,
    "entity_counts_daily": ENTITY_COUNTS_DAILY_SQL,
    "entity_share_by_type": ENTITY_SHARE_BY_TYPE_SQL,
    "entity_cooccurrence": ENTITY_COOCCURRENCE_SQL,
    "feed_stats": FEED_STATS_SQL,
    "post_stats": POST_STATS_SQL,
    "avg_post_length": AVG_POST_LENGTH_SQL,
    "processing_stats": PROCESSING_STATS_SQL,
    "avg_post_length_by_feed": AVG_POST_LENGTH_BY_FEED_SQL,
    "feed_health": FEED_HEALTH_SQL,
    "fetch_log_quality": FETCH_LOG_QUALITY_SQL,
    "feeds_failing_latest": FEEDS_FAILING_LATEST_SQL,
    "processing_stats_by_file": PROCESSING_STATS_BY_FILE_SQL,
    "feed_entity_report": FEED_ENTITY_REPORT_SQL,
    "entity_report": ENTITY_TOP_K_SQL,
    "posts_ingest": POSTS_INGEST_SQL,
    "posts_merge": POSTS_MERGE_SQL,
    "dictionary_issues": DICTIONARY_ISSUES_SQL,
    "entity_type_counts_by_feed": ENTITY_TYPE_COUNTS_BY_FEED_SQL,
    "feed_entity_coverage": FEED_ENTITY_COVERAGE_SQL,
    "entity_first_seen": ENTITY_FIRST_SEEN_SQL,
    "entity_top_k_by_feed": ENTITY_TOP_K_BY_FEED_SQL,
    "entity_type_rollup": ENTITY_TYPE_ROLLUP_SQL,
    "entity_candidates": ENTITY_CANDIDATES_SQL,
    "token_document_frequency": TOKEN_DOCUMENT_FREQUENCY_SQL,
    "token_top_k": TOKEN_TOP_K_SQL,
}
