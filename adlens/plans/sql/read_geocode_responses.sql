-- Successful replies with a non-empty result.
WITH valid AS (
  SELECT * FROM geo_responses
  WHERE json_valid(body)
    AND json_type(body) = 'OBJECT'
    AND json_type(json_extract(body, '$.status')) IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
    AND TRY_CAST(json_extract_string(body, '$.status') AS INTEGER) <> 0
    AND json_type(json_extract(body, '$.regeocode')) = 'OBJECT'
    AND len(json_keys(json_extract(body, '$.regeocode'))) > 0
)
SELECT response_id, long, lat, body, fetched_at FROM valid
