"""Reference SQL (DuckDB dialect) for the account-link components."""

# Nodes linked through a shared provider account or a shared roster login
# (compared without case and surrounding spaces); component id = smallest node.

ACCOUNT_LINK_COMPONENTS_SQL = """
WITH RECURSIVE
nodes AS (
  SELECT id AS node FROM roster WHERE id IS NOT NULL
  UNION SELECT user_id FROM identities WHERE user_id IS NOT NULL
),
keys AS (
  SELECT DISTINCT user_id AS node, 'account:' || provider || ':' || lower(trim(provider_uid)) AS key
  FROM identities WHERE user_id IS NOT NULL AND provider IS NOT NULL AND provider_uid IS NOT NULL
  UNION
  SELECT id, 'login:' || lower(trim(login)) FROM roster WHERE id IS NOT NULL AND login IS NOT NULL
),
edges AS (SELECT DISTINCT a.node AS src, b.node AS dst FROM keys a JOIN keys b ON a.key = b.key),
reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT r.node, e.dst FROM reach r JOIN edges e ON e.src = r.other
),
comp AS (SELECT node, min(other) AS component_id FROM reach GROUP BY node)
SELECT c.node AS node_id, c.component_id, s.size
FROM comp c JOIN (SELECT component_id, count(*) AS size FROM comp GROUP BY component_id) s USING (component_id)
"""
