"""Structured Streaming wrappers: each applies a batch operator to every micro-batch.

Progress lives in the query checkpoint (the stream position is committed only after
the batch's writes), so a stopped stream resumes where it left off, and every sink is
idempotent on the batch id so a replayed batch changes nothing.
"""
