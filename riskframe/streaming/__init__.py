"""Structured Streaming jobs that incrementally update features, ingested rows and scores.

The queries accept any streaming DataFrame; `jobs` runs them on a file source. Checkpoints and state
are stored in the output directory, so a job restarted on that directory resumes where it stopped.
The history tables have no event time and late rows are never dropped, so no watermarks are used.
"""
