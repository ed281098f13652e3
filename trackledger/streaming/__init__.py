"""Incremental Structured Streaming jobs. Each run processes all available data and then stops.

Records can arrive arbitrarily late and must never be dropped, so watermarks cannot be used to expire state.
Unbounded state is therefore stored in warehouse tables instead of Spark's state store. These tables are
partitioned by run day or track hash, so a micro-batch reads only the partitions for its keys and writes only
the files that contain them. As in ``plans``, functions that take ``(spark, data_dir)`` are dry runs.
"""
