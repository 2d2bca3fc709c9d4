WITH RECURSIVE links AS (
  SELECT DISTINCT t.creator_id AS a, l.creator_id AS b
  FROM app_todo t JOIN app_list l ON t.list_id = l.id
  WHERE t.creator_id IS NOT NULL AND l.creator_id IS NOT NULL AND t.creator_id <> l.creator_id),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach(node, other) AS (
  SELECT a, a FROM edges
  UNION
  SELECT r.node, e.b FROM reach r JOIN edges e ON r.other = e.a),
groups AS (SELECT node, min(other) AS group_id FROM reach GROUP BY node)
SELECT node AS user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
