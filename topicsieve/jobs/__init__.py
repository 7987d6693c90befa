"""Message processing jobs: relays, lookups and their variants.

Each `start_*` function starts a streaming job and returns its `StreamingQuery`.
"""
