-- Ad platform provider tags.
SELECT sessionid, 'channel' AS family, tag, 1 AS weight
FROM (
  SELECT sessionid, 'CN' || CAST(adplatformproviderid AS VARCHAR) AS tag FROM bid_log WHERE true
)
