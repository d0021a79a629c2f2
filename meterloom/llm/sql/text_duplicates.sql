WITH RECURSIVE split AS (
  SELECT doc_id,
         regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x20\x09-\x0D]+') AS words
  FROM documents),
placed AS (
  SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingles AS (
  SELECT DISTINCT doc_id,
         string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
           AS shingle
  FROM placed
  QUALIFY place <= greatest(n_words - 4, 1)),
sizes AS (
  SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
  SELECT one.doc_id, other.doc_id AS other_id
  FROM (shingles JOIN sizes USING (doc_id)) AS one JOIN (shingles JOIN sizes USING (doc_id)) AS other USING (shingle)
  WHERE one.doc_id <> other.doc_id
  GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
  HAVING 100 * count(*) >= 75 * (one.n_shingles + other.n_shingles - count(*))),
reached AS (
  SELECT doc_id, doc_id AS other_id FROM documents
  UNION
  SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id)
SELECT doc_id, n_shingles, (SELECT min(other_id) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id
FROM sizes
