-- Keyword tokens that are not stop words.
WITH tok AS (
  SELECT sessionid, CAST(pos AS INTEGER) AS pos, parts[pos + 1] AS word
  FROM (SELECT sessionid, string_split(keywords, '|') AS parts FROM bid_log WHERE keywords IS NOT NULL),
       range(len(parts)) t(pos)
)
SELECT sessionid, pos, word FROM tok
WHERE word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
