"""End-to-end jobs over a folder of tables.

Each job takes a SparkSession and the folder that holds one
``<table>.parquet`` per table (bid_log, app_dict_lines, stop_words,
geo_cache, geo_responses, stored_profiles, circle_people, circle_links) and
returns a DataFrame.  Jobs that write (text reports, JSON, JDBC, profile
store, geo cache) write to a fresh folder under the session's shared
checkpoint folder and return what they wrote, read back.
"""
