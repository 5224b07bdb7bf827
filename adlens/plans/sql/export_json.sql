-- The typed log read back from JSON lines equals the log.
SELECT * FROM bid_log
