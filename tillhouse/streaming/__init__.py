"""Structured Streaming jobs for the order feed and the CSV export.

Late messages are accepted without a time limit, so a watermark could never evict state. State is
therefore stored in tables rather than on the executors. Each micro-batch reads only the state
for its own keys and commits its changes atomically, together with its batch id.
"""
