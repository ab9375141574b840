"""marquee: an event-listing warehouse on Spark.

Raw scraper runs, form posts and admin edits land in Bronze tables; they are
parsed, validated and merged idempotently into a Silver star schema (listings
plus genre and artist bridges); audited rows are published to a denormalized
Gold serving table with time-based retention; and listing, moderation,
statistics, search and visitor-profile queries run over the result.

Everything is expressed with DataFrames, Spark SQL expressions and Structured
Streaming so that Catalyst plans the work and it scales out with the data.
"""

__all__ = ["config", "session"]
