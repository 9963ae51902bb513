"""Tables maintained incrementally with Structured Streaming.

No stream uses a watermark, because late data must never be dropped. Instead, results are
independent of arrival order, duplicates and replays. State grows with the number of keys, so use
the RocksDB state store on a cluster, as ``larder.session`` does.
"""
