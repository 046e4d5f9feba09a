"""Tables that are updated incrementally as files arrive, by Structured Streaming or by batch merges.

Utilities send corrections weeks late and no read may be dropped, so no watermark could safely evict anything from
Spark's state store. State is therefore kept in partitioned tables, and each batch reads and writes only the
affected partitions.
"""
