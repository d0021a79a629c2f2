WITH RECURSIVE memberships AS (
  SELECT DISTINCT subscription_id, user_name FROM metered_events WHERE subscription_id <> ''),
links AS (
  SELECT DISTINCT one.subscription_id AS source, other.subscription_id AS target
  FROM memberships AS one JOIN memberships AS other USING (user_name)
  WHERE user_name <> ''),
reachable AS (
  SELECT DISTINCT subscription_id, subscription_id AS member FROM memberships
  UNION
  SELECT subscription_id, target FROM reachable JOIN links ON source = member)
SELECT subscription_id, min(member) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY ALL
