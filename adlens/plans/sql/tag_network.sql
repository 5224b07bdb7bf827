-- Network code tags.
SELECT sessionid, 'network' AS family, tag, 1 AS weight
FROM (
  SELECT sessionid, CASE networkmannerid WHEN 1 THEN 'WIFI_D00020001' WHEN 2 THEN '４G_D00020002' WHEN 3 THEN '３G_D00020003' WHEN 4 THEN '2G_D00020004' ELSE '_D00020005' END AS tag FROM bid_log WHERE true
)
