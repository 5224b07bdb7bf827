"""adlens: Spark jobs for mobile ad-bidding logs.

The library turns raw bidding logs into typed tables, reports request, bid,
impression, click and spend funnels, builds weighted audience profiles, links
device identifiers into users with connected components, and enriches events
with business-area and point-of-interest data from geocoder replies.

Every operator is a function from DataFrames to DataFrames built from Spark's
own expressions, so Catalyst prunes columns, pushes filters to the scan and
plans partial aggregation.  Sub-packages:

``functions``  column expressions (blank tests, JVM number parsing, geohash,
               Java double text, code tables, identifier columns)
``sources``    readers, the ad-log schema and sinks
``operators``  table-level operators (funnels, reports, tags, profiles,
               identity graph, geo enrichment)
``plans``      end-to-end jobs over a folder of tables
``streaming``  Structured Streaming versions of the report and profile jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
