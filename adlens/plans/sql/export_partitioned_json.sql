-- Region counts as read back from partition folders: blank keys become ''.
SELECT ct, coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname
FROM (
SELECT CAST(count(sessionid) AS BIGINT) AS ct, provincename, cityname
FROM bid_log
GROUP BY provincename, cityname
)
