"""Independent DuckDB SQL implementations of the `songs` queries, used as test references."""

from tallyweave.plans.social_sql import components_cte

TAGGED_SONGS_CTE = """
WITH RECURSIVE catalogue_lines AS (
    SELECT line_no, fields[2] AS title, fields[3] AS artist,
           CASE WHEN regexp_full_match(fields[1], '[0-9]{1,18}') AND fields[3] <> ''
                THEN fields[1]::BIGINT END AS song_id
    FROM (SELECT line_no, string_split(line, chr(9)) AS fields FROM song_lines)
), dictionary_lines AS (
    SELECT line_no, tag,
           CASE WHEN regexp_full_match(written_id, '[0-9]{1,18}') AND tag <> ''
                THEN written_id::BIGINT END AS tag_id
    FROM (SELECT line_no, trim(split_part(line, ',', 1), ' ') AS written_id,
                 trim(regexp_extract(line, '(?s),(.*)', 1), ' ') AS tag FROM tag_lines)
), catalogue AS (
    SELECT song_id, title, artist FROM catalogue_lines WHERE song_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY song_id)
), dictionary AS (
    SELECT tag_id, tag FROM dictionary_lines WHERE tag_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY tag_id)
), tokens AS (
    SELECT *, CASE WHEN regexp_full_match(token, '[0-9]{1,18}') THEN token::BIGINT END AS tag_id
    FROM (SELECT *, unnest(string_split(line, ' ')) AS token FROM song_tag_lines)
), tag_ids AS (
    SELECT DISTINCT line_no AS song_id, tag_id FROM tokens WHERE tag_id IS NOT NULL
), line_tags AS (
    SELECT DISTINCT song_id, tag FROM tag_ids JOIN dictionary USING (tag_id)
), song_tags AS (
    SELECT *, count(*) OVER (PARTITION BY song_id) AS size
    FROM line_tags SEMI JOIN catalogue USING (song_id)
), songs AS (
    SELECT song_id, title, artist, coalesce(string_agg(tag, '|' ORDER BY tag), '') AS tags,
           count(tag)::INTEGER AS tag_count
    FROM catalogue LEFT JOIN song_tags USING (song_id) GROUP BY song_id, title, artist
)
"""

_LINKS_CTE = f"""{TAGGED_SONGS_CTE}, affinities AS (
    SELECT a.song_id AS src_id, b.song_id AS dst_id, count(*)::INTEGER AS common,
           (a.size + b.size - count(*))::INTEGER AS combined, common / combined AS weight
    FROM song_tags a JOIN song_tags b USING (tag)
    GROUP BY a.song_id, b.song_id, a.size, b.size HAVING common > combined * 0.7::DOUBLE
), different AS (
    SELECT affinities.*, s.title AS src_title, s.artist AS src_artist, d.title AS dst_title,
           d.artist AS dst_artist, least(s.tag_count, d.tag_count) AS fewest_tags
    FROM affinities JOIN songs s ON s.song_id = src_id JOIN songs d ON d.song_id = dst_id
    WHERE s.title <> d.title OR s.artist <> d.artist
), links AS (
    SELECT * FROM different WHERE fewest_tags > 5
)
"""

SONG_TAGGING_JOB = f"{TAGGED_SONGS_CTE} SELECT * FROM songs"

DICTIONARY_LOOKUP_JOIN = f"""{TAGGED_SONGS_CTE}
SELECT song_id, string_agg(tag, '|' ORDER BY tag) AS tags FROM line_tags GROUP BY song_id
"""

JOIN_VERTICES = f"""{TAGGED_SONGS_CTE}
SELECT song_id, title, artist, coalesce(string_agg(tag_id, ' ' ORDER BY tag_id), '') AS tag_ids
FROM catalogue LEFT JOIN tag_ids USING (song_id) GROUP BY song_id, title, artist
"""

SONG_PREVIEW = f"{TAGGED_SONGS_CTE} SELECT * EXCLUDE (tag_count) FROM songs ORDER BY song_id LIMIT 5"

SONG_FILES_AUDIT = f"""{TAGGED_SONGS_CTE}, keyed AS (
    SELECT 'song_lines' AS source_table, line_no, song_id AS id FROM catalogue_lines
    UNION ALL SELECT 'tag_lines', line_no, tag_id FROM dictionary_lines
)
SELECT source_table, line_no, if(id IS NULL, 'malformed', 'superseded') AS problem FROM keyed
QUALIFY id IS NULL OR line_no < max(line_no) OVER (PARTITION BY source_table, id)
UNION
SELECT 'song_tag_lines', line_no, 'no_song' FROM song_tag_lines
WHERE line_no NOT IN (SELECT song_id FROM catalogue)
UNION
SELECT 'song_tag_lines', line_no, 'bad_token' FROM tokens
WHERE token <> '' AND tag_id IS NULL AND line <> '#'
UNION
SELECT 'song_tag_lines', song_id, 'unknown_tag' FROM tag_ids ANTI JOIN dictionary USING (tag_id)
"""

TAG_USAGE = f"""{TAGGED_SONGS_CTE}, per_artist AS (
    SELECT tag, artist, count(*) AS uses FROM song_tags JOIN catalogue USING (song_id) GROUP BY ALL
)
SELECT tag, coalesce(sum(uses), 0)::BIGINT AS song_count, count(artist) AS artist_count,
       first(artist ORDER BY uses DESC, artist) AS top_artist
FROM (SELECT DISTINCT tag FROM dictionary) LEFT JOIN per_artist USING (tag) GROUP BY tag
"""

TAG_COOCCURRENCE = f"""{TAGGED_SONGS_CTE}, counted AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS uses FROM song_tags
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS both_count,
       count(*) / (a.uses + b.uses - count(*)) AS jaccard,
       count(*) * (SELECT count(DISTINCT song_id) FROM song_tags) / (a.uses * b.uses) AS lift
FROM counted a JOIN counted b ON a.song_id = b.song_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.uses, b.uses HAVING count(*) >= 5
"""

_LARGER_TAG_SETS_CTE = "".join(f""", held_{size} AS MATERIALIZED (
    SELECT song_id, smaller.tag_ids || ' ' || added.tag_ids AS tag_ids, added.highest,
           {size} AS set_size
    FROM held_{size - 1} smaller JOIN held_1 added USING (song_id)
    WHERE added.highest > smaller.highest
    QUALIFY count(*) OVER (PARTITION BY smaller.tag_ids, added.highest) >= (FROM needed)
)""" for size in (2, 3, 4))

FREQUENT_TAG_SETS = f"""{TAGGED_SONGS_CTE}, needed AS (
    SELECT greatest(25, count(DISTINCT song_id) / 100) FROM tag_ids
), held_1 AS MATERIALIZED (
    SELECT song_id, tag_id::VARCHAR AS tag_ids, tag_id AS highest, 1 AS set_size FROM tag_ids
    QUALIFY count(*) OVER (PARTITION BY tag_id) >= (FROM needed)
){_LARGER_TAG_SETS_CTE}
SELECT tag_ids, set_size, count(*) AS song_count,
       count(*) / (SELECT count(DISTINCT song_id) FROM tag_ids) AS support
FROM (FROM held_1 UNION ALL FROM held_2 UNION ALL FROM held_3 UNION ALL FROM held_4)
GROUP BY tag_ids, set_size
"""

DUPLICATE_SONG_SCORES = f"""{TAGGED_SONGS_CTE}, pairs AS (
    SELECT a.song_id AS src_id, b.song_id AS dst_id, a.tag_count + b.tag_count AS sizes,
           (SELECT count(*) FROM song_tags x JOIN song_tags y USING (tag)
            WHERE x.song_id = a.song_id AND y.song_id = b.song_id)::INTEGER AS common
    FROM songs a JOIN songs b USING (title, artist) WHERE a.song_id < b.song_id
)
SELECT src_id, dst_id, common, sizes - common AS combined,
       if(combined = 0, 0, common / combined) AS weight
FROM pairs
"""

DUPLICATE_SONG_MERGE = f"""{TAGGED_SONGS_CTE}
SELECT min(song_id) AS song_id, title, artist, count(DISTINCT song_id) AS entries,
       coalesce(string_agg(DISTINCT tag, '|' ORDER BY tag), '') AS tags
FROM catalogue LEFT JOIN song_tags USING (song_id) GROUP BY title, artist
"""

SIMILAR_SONG_PAIRS = f"{_LINKS_CTE} SELECT * FROM affinities WHERE src_id <> dst_id"

SIMILARITY_SELF_JOIN = f"{_LINKS_CTE} SELECT src_id, dst_id, weight FROM affinities"

DIFFERENT_ITEM_FILTER = f"""{_LINKS_CTE}
SELECT src_id, dst_id, common, combined, weight FROM different WHERE src_id < dst_id
"""

SIMILARITY_GRAPH_JOB = f"""{_LINKS_CTE}
SELECT src_id, dst_id, src_title, src_artist, dst_title, dst_artist, weight FROM links
"""

NEW_SONG_MATCHES = f"""{_LINKS_CTE}
SELECT src_id AS song_id, count(*) AS match_count,
       first(dst_id ORDER BY weight DESC, dst_id) AS best_match_id, max(weight) AS weight
FROM links WHERE dst_id < src_id GROUP BY src_id
"""

SONG_NEAREST_NEIGHBORS = f"""{_LINKS_CTE}
SELECT src_id AS song_id,
       (row_number() OVER (PARTITION BY src_id ORDER BY weight DESC, dst_id))::INTEGER AS rank,
       dst_id AS neighbor_id, weight
FROM links QUALIFY rank <= 10
"""

ARTIST_SIMILARITY_LINKS = f"""{_LINKS_CTE}
SELECT src_artist AS artist_a, dst_artist AS artist_b, count(*) AS link_count,
       avg(weight) AS mean_weight, max(weight) AS max_weight
FROM links WHERE src_artist < dst_artist GROUP BY ALL
"""

SONG_SIMILARITY_CLUSTERS = f"""{_LINKS_CTE}
{components_cte("SELECT song_id FROM songs WHERE tag_count > 5", "links")}
SELECT id AS song_id, component AS cluster_id,
       count(*) OVER (PARTITION BY component) AS cluster_size
FROM components
"""
