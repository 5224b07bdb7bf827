-- Business-area names of each successful reply.
WITH valid AS (
  SELECT * FROM geo_responses
  WHERE json_valid(body)
    AND json_type(body) = 'OBJECT'
    AND json_type(json_extract(body, '$.status')) IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
    AND TRY_CAST(json_extract_string(body, '$.status') AS INTEGER) <> 0
    AND json_type(json_extract(body, '$.regeocode')) = 'OBJECT'
    AND len(json_keys(json_extract(body, '$.regeocode'))) > 0
),
ac AS (
  SELECT response_id, long, lat, json_extract(body, '$.regeocode.addressComponent') AS ac FROM valid
),
arr AS (
  SELECT *, CASE WHEN json_exists(ac, '$.businessAreas') THEN json_extract(ac, '$.businessAreas')
                   ELSE json_extract(ac, '$.businessAresArray') END AS arr
  FROM ac
),
named AS (
  SELECT response_id, long, lat,
         CASE WHEN json_type(ac) <> 'OBJECT' THEN []::VARCHAR[]
            WHEN json_type(arr) <> 'ARRAY' OR arr IS NULL THEN []::VARCHAR[]
            ELSE [json_extract_string(x, '$.name') FOR x IN json_extract(arr, '$[*]')
                  IF json_type(x) = 'OBJECT' AND json_type(json_extract(x, '$.name')) = 'VARCHAR'] END AS areas
  FROM arr
)
SELECT response_id, long, lat, areas FROM named
