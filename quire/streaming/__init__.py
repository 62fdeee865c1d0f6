"""Structured Streaming versions of the jobs, kept current as rows arrive.

Every stream keeps its progress and state in a checkpoint folder, so a stop
and restart resumes where it left off.  Aggregates run in update mode and
write each micro-batch's changed rows into an upsert log (one folder per
batch id, overwritten if the batch is retried); the current table is the
latest row per key.  Row-wise results go to a file sink, whose commit log
makes appends exactly-once.
"""
