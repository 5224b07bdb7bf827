-- OS code tags.
SELECT sessionid, 'os' AS family, tag, 1 AS weight
FROM (
  SELECT sessionid, CASE client WHEN 1 THEN 'Andriod_D00010001' WHEN 2 THEN 'IOS_D00010002' WHEN 3 THEN 'WinPhone_D00010003' ELSE '其它D00010004' END AS tag FROM bid_log WHERE true
)
