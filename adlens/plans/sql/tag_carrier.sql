-- Carrier code tags.
SELECT sessionid, 'carrier' AS family, tag, 1 AS weight
FROM (
  SELECT sessionid, CASE ispid WHEN 1 THEN '移动_D0003001' WHEN 2 THEN '联通_D0003002' WHEN 3 THEN '电信_D0003003' ELSE '_D00030004' END AS tag FROM bid_log WHERE true
)
