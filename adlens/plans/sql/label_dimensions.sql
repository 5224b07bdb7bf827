-- Report labels of each row.
SELECT sessionid, ispid, networkmannername, devicetype, client,
       CASE ispid WHEN 1 THEN '电信' WHEN 2 THEN '联通' WHEN 3 THEN '移动' ELSE '其他' END AS carrier,
       CASE WHEN networkmannername IN ('2G', '3G', '4G', 'WiFi') THEN networkmannername ELSE '其他' END AS network,
       CASE devicetype WHEN 1 THEN '手机' WHEN 2 THEN '平板' ELSE '其他' END AS device_type,
       CASE client WHEN 1 THEN 'Andriod' WHEN 2 THEN 'IOS' WHEN 3 THEN 'wp' ELSE '其他' END AS os
FROM bid_log
