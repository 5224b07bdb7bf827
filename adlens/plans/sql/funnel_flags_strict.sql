-- Strict per-row measures.
SELECT sessionid, provincename, cityname, appid, appname,
       CAST(CASE WHEN requestmode = 1 AND processnode IN (1, 2, 3) THEN 1 ELSE 0 END AS INTEGER) AS raw_requests,
       CAST(CASE WHEN requestmode = 1 AND processnode IN (2, 3) THEN 1 ELSE 0 END AS INTEGER) AS valid_requests,
       CAST(CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 ELSE 0 END AS INTEGER) AS ad_requests,
       CAST(CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END AS INTEGER) AS impressions,
       CAST(CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END AS INTEGER) AS clicks,
       CAST(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 ELSE 0 END AS INTEGER) AS bids,
       CAST(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0 THEN 1 ELSE 0 END AS INTEGER) AS wins,
       CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0 THEN winprice / 1000 ELSE 0.0 END AS spend,
       CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0 THEN adpayment / 1000 ELSE 0.0 END AS cost
FROM bid_log
