"""Incremental ingestion with Structured Streaming: bronze lines, stage parsing and silver upserts.

Each layer is a file stream with its own checkpoint, triggered with ``availableNow`` so that a
refresh takes exactly the files not seen before and then stops. Outputs are written from
``foreachBatch`` under the micro-batch id and overwritten on replay, so a restarted query that
re-runs its last batch leaves silver, quarantine and metrics exactly as a single run would.
"""
