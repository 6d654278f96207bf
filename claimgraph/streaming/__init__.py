"""Structured Streaming jobs on the claim feed and the batch ledger.

Records can arrive days late or be redelivered at any time, and none may be dropped, so no job sets a watermark.
State is retained indefinitely in RocksDB or in a table, and results do not depend on arrival order or batching.
"""
