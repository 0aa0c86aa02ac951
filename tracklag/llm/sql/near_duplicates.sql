-- Every two documents that share a four-word shingle are compared. Needs distinct ids.
WITH RECURSIVE words AS (
  SELECT doc_id, regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS w
  FROM documents
), numbered AS (
  SELECT doc_id, unnest(w) AS word, unnest(range(len(w))) AS place, len(w) AS n_words FROM words
), shingles AS (
  SELECT DISTINCT doc_id, string_agg(word, ' ') OVER four AS shingle FROM numbered
  WINDOW four AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
  QUALIFY place <= greatest(n_words - 4, 0)
), sizes AS (
  SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
  SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS common
  FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
  SELECT src, dst FROM shared JOIN sizes a ON src = a.doc_id JOIN sizes b ON dst = b.doc_id
  WHERE 100 * common >= 80 * (a.n + b.n - common)
), reached AS (
  SELECT doc_id, doc_id AS other FROM documents
  UNION SELECT doc_id, dst FROM reached JOIN links ON other = src
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
