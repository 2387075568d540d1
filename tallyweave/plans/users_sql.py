"""Independent DuckDB SQL implementations of the `users` queries, used as test references."""

_USERS_CTE = """
WITH pairs AS (
    SELECT line_no, unnest(found) AS pair, generate_subscripts(found, 1) AS position
    FROM (SELECT line_no, regexp_extract_all(line, '[A-Za-z0-9_]+="[^"]*"') AS found FROM user_dump)
), attributes AS (
    SELECT line_no, split_part(pair, '=', 1) AS attr_name,
           arg_max(split_part(pair, '"', 2), position) AS attr_value
    FROM pairs GROUP BY ALL
), lines AS (
    SELECT line_no, attrs, attrs['Id'] AS id,
           CASE WHEN regexp_full_match(attrs['Reputation'], '[+-]?[0-9]+')
                THEN try_cast(attrs['Reputation'] AS INTEGER) END AS reputation,
           CASE WHEN regexp_full_match(attrs['Id'], '[+-]?[0-9]+')
                THEN try_cast(attrs['Id'] AS BIGINT) END AS id_number
    FROM user_dump LEFT JOIN (
        SELECT line_no, map(list(attr_name), list(attr_value)) AS attrs FROM attributes GROUP BY ALL
    ) USING (line_no)
), user_lines AS (
    SELECT * FROM lines WHERE id <> '' AND reputation IS NOT NULL
), users AS (
    SELECT * FROM user_lines QUALIFY line_no = max(line_no) OVER (PARTITION BY id)
)
"""

_LEADERBOARD_ORDER_BY = "ORDER BY reputation DESC, id_number NULLS LAST, id"


def _decoded_attribute_sql(name: str) -> str:
    code_point = (
        "CASE WHEN piece LIKE '&#x%' THEN try_cast('0x' || piece[4:-2] AS INTEGER)"
        " WHEN piece LIKE '&#%' THEN try_cast(piece[3:-2] AS INTEGER) END"
    )
    return f"""
    CASE WHEN contains(attrs['{name}'], '&') THEN array_to_string(list_transform(
        regexp_extract_all(attrs['{name}'], '&([a-z]+|#[0-9]+|#x[0-9A-Fa-f]+);|&|[^&]+'),
        lambda piece: CASE
            WHEN piece = '&lt;' THEN '<' WHEN piece = '&gt;' THEN '>' WHEN piece = '&amp;' THEN '&'
            WHEN piece = '&quot;' THEN '"' WHEN piece = '&apos;' THEN chr(39)
            WHEN ({code_point}) IN (9, 10, 13) OR ({code_point}) BETWEEN 32 AND 55295
              OR ({code_point}) BETWEEN 57344 AND 65533 OR ({code_point}) BETWEEN 65536 AND 1114111
            THEN chr({code_point})
            ELSE piece END), '')
    ELSE attrs['{name}'] END"""


def _timestamp_attribute_sql(name: str) -> str:
    return rf"""
    CASE WHEN regexp_full_match(attrs['{name}'], '\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d\.\d\d\d')
         THEN try_strptime(attrs['{name}'], '%Y-%m-%dT%H:%M:%S.%g') END"""


def _integer_attribute_sql(name: str) -> str:
    return f"""
    CASE WHEN regexp_full_match(attrs['{name}'], '[+-]?[0-9]+')
         THEN try_cast(attrs['{name}'] AS BIGINT) END"""


USER_DUMP_ATTRIBUTES = f"{_USERS_CTE} SELECT * FROM attributes"

REQUIRED_ATTRIBUTES = f"{_USERS_CTE} SELECT line_no, id, reputation FROM user_lines"

USER_DUMP_AUDIT = f"""{_USERS_CTE}
SELECT CASE WHEN attrs IS NULL THEN 'no_attributes'
            WHEN coalesce(id, '') = '' THEN 'no_id'
            WHEN attrs['Reputation'] IS NULL THEN 'no_reputation'
            WHEN reputation IS NULL THEN 'bad_reputation'
            WHEN line_no IN (SELECT line_no FROM users) THEN 'current'
            ELSE 'superseded' END AS status,
       count(*) AS line_count, min(line_no) AS first_line_no
FROM lines GROUP BY 1
"""

USER_TABLE_LOAD = f"""{_USERS_CTE}
SELECT id, reputation,
       {_decoded_attribute_sql("DisplayName")} AS display_name,
       {_decoded_attribute_sql("Location")} AS location,
       {_decoded_attribute_sql("AboutMe")} AS about_me,
       {_timestamp_attribute_sql("CreationDate")} AS created_at,
       {_timestamp_attribute_sql("LastAccessDate")} AS last_access_at,
       {_integer_attribute_sql("Views")} AS views,
       {_integer_attribute_sql("UpVotes")} AS up_votes,
       {_integer_attribute_sql("DownVotes")} AS down_votes
FROM users
"""

USER_CELLS_EXPORT = f"""{_USERS_CTE}
SELECT hex(id) AS row_key_hex, 'info' AS family, 'id' AS qualifier, hex(id) AS value_hex FROM users
UNION ALL
SELECT hex(id), 'info', 'reputation', printf('%08X', reputation::BIGINT & 4294967295) FROM users
"""

CELL_STORE_SYNC_JOB = f"""{_USERS_CTE}, exports AS (
    SELECT line_no,
           count(*) FILTER (starts_with(line, '<?xml')) OVER (ORDER BY line_no) AS export_no
    FROM user_dump
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY export_no {_LEADERBOARD_ORDER_BY}) AS place
    FROM (SELECT * FROM user_lines JOIN exports USING (line_no)
          QUALIFY line_no = max(line_no) OVER (PARTITION BY export_no, id))
), stored AS (
    SELECT * FROM (SELECT 'users' AS table_name, * FROM ranked
                   UNION ALL SELECT 'topten', * FROM ranked WHERE place <= 10)
    QUALIFY export_no = max(export_no) OVER (PARTITION BY table_name, id)
)
SELECT table_name, hex(id) AS row_key_hex, 'info' AS family,
       unnest(['id', 'reputation']) AS qualifier,
       unnest([hex(id), printf('%08X', reputation::BIGINT & 4294967295)]) AS value_hex, export_no
FROM stored
"""

TOP_K = f"""{_USERS_CTE}
SELECT (row_number() OVER ({_LEADERBOARD_ORDER_BY}))::INTEGER AS rank,
       line_no, id, reputation, attrs['DisplayName'] AS display_name
FROM users QUALIFY rank <= 10
"""

LEADERBOARD_JOB = f"SELECT rank, id, reputation FROM ({TOP_K})"

LIVE_LEADERBOARD = LEADERBOARD_JOB

LEADERBOARD_DISTINCT_SCORES = f"""{_USERS_CTE}
SELECT (row_number() OVER (ORDER BY reputation DESC))::INTEGER AS rank,
       arg_max(id, line_no) AS id, reputation
FROM user_lines GROUP BY reputation QUALIFY rank <= 10
"""

LEADERBOARD_BY_LOCATION = f"""{_USERS_CTE}
SELECT location, (row_number() OVER (PARTITION BY location {_LEADERBOARD_ORDER_BY}))::INTEGER AS rank,
       id, reputation
FROM (SELECT *, lower(trim(attrs['Location'], ' ')) AS location FROM users)
WHERE location <> '' QUALIFY rank <= 10
"""

REPUTATION_RANKS = f"""{_USERS_CTE}
SELECT id, reputation, row_number() OVER ({_LEADERBOARD_ORDER_BY}) AS rank,
       rank() OVER (ORDER BY reputation DESC) AS shared_rank,
       (rank() OVER (ORDER BY reputation) - 1) / count(*) OVER () AS share_below
FROM users
"""
