"""Structured Streaming forms of the jobs.

Each job reads landed logs with ``readStream`` and handles every micro-batch as
sets (``foreachBatch``): what it must remember lies in bucketed tables
(``tidelog.sources.buckets``), of which a batch rewrites only the buckets it
touches.  All changes carry the batch's number and start from the state before
it, so a batch that is repeated after a failure leaves the same state and output.
Append logs are ``batch_id=N`` folders, written anew when a batch is repeated.

Every job is a ``run_*`` function that processes what has landed in its
input folders since the last run and stops, and a ``read_*`` function for its
result (``tidelog.streaming.runs``).  ``tidelog.streaming.applications`` runs
them side by side on message topics until they are stopped.
"""
