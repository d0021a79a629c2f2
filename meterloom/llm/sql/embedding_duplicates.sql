WITH RECURSIVE vectors AS (
  SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vector
  FROM embeddings
  WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0),
links AS (
  SELECT one.vec_id, other.vec_id AS other_id
  FROM vectors AS one JOIN vectors AS other
    ON one.vec_id <> other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.9),
reached AS (
  SELECT vec_id, vec_id AS other_id FROM embeddings
  UNION
  SELECT reached.vec_id, links.other_id FROM reached JOIN links ON links.vec_id = reached.other_id)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other_id) AS component_id, vec_id = min(other_id) AS kept
FROM reached
GROUP BY vec_id
