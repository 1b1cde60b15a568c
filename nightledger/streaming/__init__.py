"""Structured Streaming jobs that incrementally update stored tables from the change feeds.

Records can arrive arbitrarily late and none may be dropped, so these jobs use no watermarks. They also avoid stateful
operators, whose state would never expire. State is kept in tables partitioned by month instead. Each micro-batch
reads only the relevant partitions and writes only new or changed rows.
"""
