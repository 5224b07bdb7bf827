WITH billed AS (
  SELECT DISTINCT sessionid, advertisersid, winprice, adpayment,
    CASE WHEN regexp_full_match(requestdate, '\d{4}(-\d\d-|/\d\d/)\d\d \d\d:\d\d:\d\d')
         THEN CAST(TRY_CAST(replace(requestdate, '/', '-') AS TIMESTAMP) AS DATE) END AS day
  FROM bid_log WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1
), daily AS (
  SELECT advertisersid, day, count(*) AS billed, sum(winprice) AS s, sum(adpayment) AS c
  FROM billed GROUP BY ALL
)
SELECT advertisersid, day, billed, s / 1000 AS spend, c / 1000 AS cost,
  (SELECT sum(e.s) / 1000 FROM daily e
   WHERE e.advertisersid = d.advertisersid AND e.day <= d.day) AS spend_to_date
FROM daily d
