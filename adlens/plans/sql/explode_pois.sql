-- One row per POI object of successful replies.
WITH valid AS (
  SELECT * FROM geo_responses
  WHERE json_valid(body)
    AND json_type(body) = 'OBJECT'
    AND json_type(json_extract(body, '$.status')) IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
    AND TRY_CAST(json_extract_string(body, '$.status') AS INTEGER) <> 0
    AND json_type(json_extract(body, '$.regeocode')) = 'OBJECT'
    AND len(json_keys(json_extract(body, '$.regeocode'))) > 0
),
pl AS (
  SELECT response_id, json_extract(body, '$.regeocode.pois') AS pois FROM valid
  WHERE json_type(json_extract(body, '$.regeocode.pois')) = 'ARRAY'
),
el AS (
  SELECT response_id, CAST(i AS INTEGER) AS pos, json_extract(pois, '$[' || i || ']') AS poi
  FROM pl, range(CAST(json_array_length(pois) AS BIGINT)) t(i)
),
obj AS (
  SELECT response_id, pos,
         json_extract(poi, '$.businessarea') AS ba, json_extract(poi, '$.type') AS ty
  FROM el WHERE json_type(poi) = 'OBJECT'
),
txt AS (
  SELECT response_id, pos,
         CASE WHEN json_type(ba) = 'VARCHAR' THEN json_extract_string(ba, '$') ELSE CAST(ba AS VARCHAR) END AS businessarea,
         CASE WHEN json_type(ty) = 'VARCHAR' THEN json_extract_string(ty, '$') ELSE CAST(ty AS VARCHAR) END AS type,
         coalesce(json_type(ba) = 'VARCHAR', false) AS ba_text, coalesce(json_type(ty) = 'VARCHAR', false) AS ty_text
  FROM obj
)
SELECT response_id, pos, businessarea, type FROM txt
