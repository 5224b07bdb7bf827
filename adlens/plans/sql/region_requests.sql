-- Standard request stages per province and city.
SELECT provincename, cityname,
       CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 1 THEN 1 ELSE 0 END) AS BIGINT) AS raw_requests,
       CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS valid_requests,
       CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 3 THEN 1 ELSE 0 END) AS BIGINT) AS ad_requests
FROM bid_log
GROUP BY provincename, cityname
