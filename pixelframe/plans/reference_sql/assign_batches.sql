WITH t AS (
  SELECT source, value,
         CASE WHEN ends_with(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS text
  FROM pixel_lines
), j AS (
  SELECT *, string_split(text, ',') AS f FROM t
), k AS (
  SELECT *,
    CASE WHEN trim(text, ' ') = '' THEN 'blank'
         WHEN split_part(text, ',', 1) = 'label' THEN 'header'
         WHEN len(f) <> 65 THEN 'field_count'
         WHEN NOT regexp_full_match(trim(f[1], ' '), '0*[0-8]') THEN 'label'
         WHEN NOT list_bool_and(list_transform(f[2:65],
                lambda x: regexp_full_match(trim(x, ' '), '[0-9]+(\.[0-9]+)?'))) THEN 'pixel'
         ELSE 'data' END AS kind
  FROM j
), examples AS (
  SELECT source,
    CASE WHEN starts_with(source, 'incoming/test/') THEN 'test' ELSE 'train' END AS split,
    md5(array_to_string(list_transform(f, lambda x: trim(x, ' ')), ',')) AS example_key,
    CAST(trim(f[1], ' ') AS INTEGER) AS label,
    'class_' || CAST(CAST(trim(f[1], ' ') AS INTEGER) AS VARCHAR) AS category,
    list_transform(f[2:65], lambda x: CAST(trim(x, ' ') AS FLOAT)) AS features,
    array_to_string(list_transform(f, lambda x: trim(x, ' ')), ',') AS text
  FROM k WHERE kind = 'data'
)
, keyed AS (
  SELECT example_key, CAST(('0x' || substr(md5('5:' || example_key), 1, 8)) AS BIGINT) AS k FROM examples WHERE split = 'train'
), numbered AS (
  SELECT example_key, CAST(k % 3 AS INTEGER) AS shard,
         row_number() OVER (PARTITION BY k % 3 ORDER BY k, example_key) - 1 AS n
  FROM keyed
)
SELECT example_key, shard, CAST(n // 100 AS BIGINT) AS batch, CAST(n // 100 // 5 AS BIGINT) AS round
FROM numbered
