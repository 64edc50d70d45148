"""Structured Streaming jobs.

Each job takes a source, a sink, a ``progress`` checkpoint folder and a run mode, and returns the started query.
Callers must await the query, because arrival-time jobs only publish a backlog's windows at that point. A job
restarted with the same progress folder resumes where it stopped.
"""
