WITH rows AS (
  SELECT DISTINCT batch_id, version, lo, hi, label FROM annotations
), sheets AS (
  SELECT r.* FROM rows r
  JOIN (SELECT batch_id, max(version) AS v FROM rows GROUP BY batch_id) c
    ON r.batch_id = c.batch_id AND r.version = c.v
), ranged AS (
  SELECT *, max(hi) OVER (PARTITION BY batch_id, version ORDER BY lo, hi, label
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_hi
  FROM sheets WHERE lo < hi
), judged AS (
  SELECT s.batch_id, s.version,
         count(r.lo) AS ranges,
         coalesce(max(CAST(r.label IS NULL OR r.label < 0 OR r.label > 8 AS INTEGER)), 0) AS bad_label,
         coalesce(max(CAST(coalesce(r.lo < r.prev_hi, false) AS INTEGER)), 0) AS overlap
  FROM (SELECT DISTINCT batch_id, version FROM sheets) s
  LEFT JOIN ranged r ON r.batch_id = s.batch_id AND r.version = s.version
  GROUP BY s.batch_id, s.version
), sheet_status AS (
  SELECT batch_id, version, ranges,
         CASE WHEN bad_label = 1 THEN 'label' WHEN overlap = 1 THEN 'overlap' END AS reason
  FROM judged
), current_ranges AS (
  SELECT r.batch_id, r.version, r.lo, r.hi, r.label FROM ranged r
  JOIN sheet_status v ON r.batch_id = v.batch_id AND r.version = v.version
  WHERE v.reason IS NULL
), positions AS (
  SELECT path, batch_id,
         row_number() OVER (PARTITION BY batch_id ORDER BY CAST(path AS BLOB)) - 1 AS position
  FROM photo_files
), labelled AS (
  SELECT p.path, p.batch_id, CAST(p.position AS BIGINT) AS position,
         CAST(CASE WHEN v.batch_id IS NULL THEN NULL ELSE coalesce(c.label, 1) END AS INTEGER) AS label
  FROM positions p
  LEFT JOIN (SELECT batch_id FROM sheet_status WHERE reason IS NULL) v ON p.batch_id = v.batch_id
  LEFT JOIN current_ranges c ON c.batch_id = p.batch_id AND p.position >= c.lo AND p.position < c.hi
)
SELECT batch_id, version, lo, hi, label FROM current_ranges
