-- Distinct stop words, exactly as stored.
SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL
