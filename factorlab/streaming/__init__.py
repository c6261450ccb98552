"""Structured Streaming forms of ingest, assignment and request answering.

Each job reads its input as a file stream, writes through file sinks with a
checkpoint (exactly-once: a restart resumes where the last committed batch
ended), and keeps its output and quarantine as separate tables.
"""
