"""Independent DuckDB SQL implementations of the `social` queries, used as a test reference."""

_GRAPH_CTE = """
WITH RECURSIVE listed AS (
    SELECT DISTINCT ON (member_id) * FROM members
    ORDER BY member_id, name NULLS FIRST, age NULLS FIRST
), ids AS (
    SELECT member_id FROM members
    UNION SELECT src_id FROM like_edges UNION SELECT dst_id FROM like_edges
), incoming AS (
    SELECT dst_id AS member_id, count(*) AS in_deg FROM like_edges GROUP BY ALL
), outgoing AS (
    SELECT src_id AS member_id, count(*) AS out_deg FROM like_edges GROUP BY ALL
), vertices AS (
    SELECT member_id, name, age, coalesce(in_deg, 0) AS in_deg, coalesce(out_deg, 0) AS out_deg
    FROM ids LEFT JOIN listed USING (member_id)
    LEFT JOIN incoming USING (member_id) LEFT JOIN outgoing USING (member_id)
), triplets AS (
    SELECT src_id, s.name AS src_name, s.age AS src_age,
           dst_id, d.name AS dst_name, d.age AS dst_age, likes
    FROM like_edges JOIN vertices s ON s.member_id = src_id JOIN vertices d ON d.member_id = dst_id
), followers AS (
    SELECT DISTINCT ON (dst_id) dst_id AS member_id, src_id AS oldest_follower_id,
           src_name AS oldest_follower_name, src_age AS oldest_follower_age,
           avg(src_age) OVER (PARTITION BY dst_id) AS avg_follower_age
    FROM triplets WHERE src_age IS NOT NULL ORDER BY dst_id, src_age DESC, src_id
), older AS (
    SELECT * FROM vertices WHERE age > 30
), older_edges AS (
    SELECT src_id, dst_id, likes FROM triplets WHERE src_age > 30 AND dst_age > 30
), simple AS (
    SELECT DISTINCT src_id, dst_id FROM like_edges WHERE src_id <> dst_id
), neighbors AS (
    SELECT src_id, dst_id FROM simple UNION SELECT dst_id, src_id FROM simple
)
"""


def components_cte(ids_query: str, edge_table: str) -> str:
    """Build the `components(id, component)` CTE from an id query and a `src_id, dst_id` table."""
    return f"""
, undirected AS MATERIALIZED (
    SELECT src_id, dst_id FROM {edge_table} UNION SELECT dst_id, src_id FROM {edge_table}
), components(id, component) USING KEY (id) AS (
    SELECT id, id FROM ({ids_query}) given(id)
    UNION ALL
    SELECT dst_id, min(sender.component)
    FROM components sender JOIN undirected ON src_id = sender.id
    JOIN recurring.components receiver ON receiver.id = dst_id
    WHERE sender.component < receiver.component GROUP BY dst_id
)
"""


_OLDER_COMPONENTS_CTE = _GRAPH_CTE + components_cte(
    "SELECT member_id FROM older", "older_edges"
)

SOCIAL_GRAPH_LOAD = f"""{_GRAPH_CTE}
SELECT member_id, name, age,
       (SELECT count(*) FROM members m WHERE m.member_id = v.member_id) AS source_rows,
       (SELECT count(*) > 1 FROM (SELECT DISTINCT * FROM members) m
        WHERE m.member_id = v.member_id) AS conflicting
FROM vertices v
"""

SOCIAL_GRAPH_JOB = f"""{_OLDER_COMPONENTS_CTE}
SELECT vertices.*, oldest_follower_id, oldest_follower_name, avg_follower_age, component
FROM vertices LEFT JOIN followers USING (member_id) LEFT JOIN components ON id = member_id
"""

MEMBERS_AGED_30_PLUS = f"""{_GRAPH_CTE}
SELECT *, coalesce(name, 'null') || ' is ' || age AS line FROM listed WHERE age >= 30
"""

MAP_VERTICES = f"""{_GRAPH_CTE}
SELECT member_id, name, (floor(age / 10) * 10)::INTEGER AS age_band FROM vertices
"""

LIKE_TRIPLETS = f"""{_GRAPH_CTE}
SELECT *, coalesce(src_name, 'null') || ' likes ' || coalesce(dst_name, 'null') AS line
FROM triplets
"""

STRONG_LIKE_TRIPLETS = f"""{_GRAPH_CTE}
SELECT * EXCLUDE (src_age, dst_age),
       coalesce(src_name, 'null') || ' loves ' || coalesce(dst_name, 'null') AS line
FROM triplets WHERE likes > 5
"""

IN_DEGREES = f"{_GRAPH_CTE} SELECT * FROM incoming"

OUT_DEGREES = f"{_GRAPH_CTE} SELECT * FROM outgoing"

OUTER_JOIN_VERTICES = f"{_GRAPH_CTE} SELECT * FROM vertices"

LIVE_MEMBER_DEGREES = f"""{_GRAPH_CTE}
SELECT member_id, in_deg, out_deg FROM vertices WHERE in_deg + out_deg > 0
"""

BALANCED_DEGREE_MEMBERS = f"""{_GRAPH_CTE}
SELECT member_id, name, in_deg AS degree FROM vertices WHERE in_deg = out_deg
"""

DEGREE_DISTRIBUTION = f"""{_GRAPH_CTE}
SELECT DISTINCT direction, degree, count(*) OVER (PARTITION BY direction, degree) AS vertex_count,
       cume_dist() OVER (PARTITION BY direction ORDER BY degree DESC) AS share_at_least
FROM (SELECT 'in' AS direction, in_deg AS degree FROM vertices
      UNION ALL SELECT 'out', out_deg FROM vertices)
"""

OLDEST_FOLLOWER = f"{_GRAPH_CTE} SELECT * EXCLUDE (avg_follower_age) FROM followers"

AVG_FOLLOWER_AGE = f"{_GRAPH_CTE} SELECT member_id, avg_follower_age FROM followers"

FOLLOWER_REPORT_LINES = f"""{_GRAPH_CTE}, means AS (
    SELECT dst_id AS member_id, sum(src_age)::DOUBLE / count(src_age) AS mean
    FROM triplets WHERE src_age IS NOT NULL GROUP BY ALL
)
SELECT member_id,
       format('User {{}} is called {{}} and is liked by {{}} people.', member_id, shown, in_deg)
           AS liked_line,
       if(mean IS NULL, nobody,
          coalesce(oldest_follower_name, 'null') || ' is the oldest follower of ' || shown || '.')
           AS oldest_line,
       if(mean IS NULL, nobody,
          'The average age of ' || shown || '''s followers is ' || mean || '.') AS average_line
FROM (SELECT *, coalesce(name, 'null') AS shown, shown || ' does not have any followers.' AS nobody
      FROM vertices)
LEFT JOIN followers USING (member_id) LEFT JOIN means USING (member_id)
"""

FOLLOWER_LIKE_TOTALS = f"""{_GRAPH_CTE}
SELECT dst_id AS member_id, count(*) AS in_deg, count(DISTINCT src_id) AS followers,
       sum(likes)::BIGINT AS total_likes, min(src_age) AS youngest_age, max(src_age) AS oldest_age,
       count(*) FILTER (src_age > dst_age) AS from_older
FROM triplets GROUP BY ALL
"""

SUBGRAPH = f"{_GRAPH_CTE} SELECT * FROM older_edges"

OLDER_STRONG_SUBGRAPH = f"""{_GRAPH_CTE}, kept AS (SELECT * FROM older_edges WHERE likes > 5)
SELECT * FROM kept
UNION ALL
SELECT member_id, NULL, NULL FROM older
WHERE member_id NOT IN (SELECT src_id FROM kept UNION SELECT dst_id FROM kept)
"""

MUTUAL_LIKES = """
WITH sums AS (
    SELECT src_id, dst_id, sum(coalesce(likes, 0))::BIGINT AS likes FROM like_edges GROUP BY 1, 2
)
SELECT up.src_id AS low_id, up.dst_id AS high_id, up.likes AS low_to_high, down.likes AS high_to_low
FROM sums up JOIN sums down ON up.src_id = down.dst_id AND up.dst_id = down.src_id
WHERE up.src_id < up.dst_id
"""

AGE_BAND_LIKE_FLOWS = f"""{_GRAPH_CTE}
SELECT *, edge_count / sum(edge_count) OVER (PARTITION BY src_band) AS share_of_src
FROM (
    SELECT (floor(src_age / 10) * 10)::INTEGER AS src_band,
           (floor(dst_age / 10) * 10)::INTEGER AS dst_band,
           count(*) AS edge_count, sum(coalesce(likes, 0))::BIGINT AS total_likes
    FROM triplets GROUP BY ALL
)
"""

LIKE_SUGGESTIONS = f"""{_GRAPH_CTE}, candidates AS (
    SELECT one.src_id, two.dst_id, count(*) AS via_count
    FROM simple one JOIN simple two ON one.dst_id = two.src_id
    WHERE one.src_id <> two.dst_id GROUP BY ALL
)
SELECT src_id AS member_id,
       (row_number() OVER (PARTITION BY src_id ORDER BY via_count DESC, dst_id))::INTEGER AS rank,
       dst_id AS suggested_id, via_count
FROM candidates ANTI JOIN simple USING (src_id, dst_id) QUALIFY rank <= 10
"""

MEMBER_TRIANGLES = f"""{_GRAPH_CTE}, rising AS (
    SELECT * FROM neighbors WHERE src_id < dst_id
), corners AS (
    SELECT unnest([a.src_id, a.dst_id, b.dst_id]) AS member_id
    FROM rising a JOIN rising b ON a.dst_id = b.src_id
    JOIN rising c ON c.src_id = a.src_id AND c.dst_id = b.dst_id
), counts AS (
    SELECT member_id,
           (SELECT count(*) FROM neighbors WHERE src_id = ids.member_id) AS neighbor_count,
           (SELECT count(*) FROM corners WHERE corners.member_id = ids.member_id) AS triangles
    FROM ids
)
SELECT *, if(neighbor_count < 2, 0, 2 * triangles / (neighbor_count * (neighbor_count - 1)))
              AS clustering
FROM counts
"""

SIMILAR_TASTE_MEMBERS = f"""{_GRAPH_CTE}, sized AS (
    SELECT *, count(*) OVER (PARTITION BY src_id) AS size FROM simple QUALIFY size > 5
)
SELECT a.src_id AS low_id, b.src_id AS high_id, count(*)::INTEGER AS common,
       (a.size + b.size - count(*))::INTEGER AS combined, common / combined AS weight
FROM sized a JOIN sized b ON a.dst_id = b.dst_id AND a.src_id < b.src_id
GROUP BY a.src_id, b.src_id, a.size, b.size HAVING common > combined * 0.7::DOUBLE
"""

MEMBER_COMPONENTS = f"""{_GRAPH_CTE}{components_cte("SELECT member_id FROM ids", "simple")}
SELECT id AS member_id, component, count(*) OVER (PARTITION BY component) AS component_size
FROM components
"""

CONNECTED_COMPONENTS = f"""{_OLDER_COMPONENTS_CTE}
SELECT member_id, component,
       coalesce(name, 'null') || ' is in component ' || component AS component_line
FROM older JOIN components ON id = member_id
"""

OLDER_COMMUNITY_SUMMARY = f"""{_OLDER_COMPONENTS_CTE}
SELECT component, count(*) AS member_count, sum(liked)::BIGINT AS edge_count, avg(age) AS avg_age,
       first(member_id ORDER BY liked DESC, member_id) AS top_member_id
FROM (SELECT *, (SELECT count(*) FROM older_edges WHERE dst_id = member_id) AS liked FROM older)
JOIN components ON id = member_id GROUP BY component
"""

FOLLOWER_HOP_DISTANCES = f"""{_GRAPH_CTE}, distances(member_id, hops) USING KEY (member_id) AS (
    (SELECT member_id, 0 FROM incoming ORDER BY in_deg DESC, member_id LIMIT 1)
    UNION ALL
    SELECT DISTINCT src_id, hops + 1 FROM distances JOIN simple ON dst_id = member_id
    WHERE src_id NOT IN (SELECT member_id FROM recurring.distances)
)
SELECT member_id, hops,
       (SELECT min(dst_id) FROM simple JOIN distances nearer ON nearer.member_id = dst_id
        WHERE src_id = own.member_id AND nearer.hops = own.hops - 1) AS next_id
FROM (SELECT * FROM ids LEFT JOIN distances USING (member_id)) own
"""

_LABEL_PROPAGATION_CTE = "".join(f""", labels_{step + 1} AS (
    SELECT DISTINCT ON (dst_id) dst_id AS member_id, community
    FROM ballots JOIN labels_{step} ON member_id = src_id
    GROUP BY dst_id, community ORDER BY dst_id, count(*) DESC, community
)""" for step in range(5))

LABEL_SPREAD_COMMUNITIES = f"""{_GRAPH_CTE}, ballots AS (
    SELECT * FROM neighbors UNION ALL SELECT member_id, member_id FROM ids
), labels_0 AS (
    SELECT member_id, member_id AS community FROM ids
){_LABEL_PROPAGATION_CTE}
SELECT *, count(*) OVER (PARTITION BY community) AS community_size FROM labels_5
"""
