"""Structured Streaming jobs that update tables incrementally as files arrive.

Each `update_*` function processes the files added since its last run and returns the table.
Its target directory holds both the table and the streaming checkpoint, so a run can stop at any point
and the next one resumes from there. No watermarks are used, because late data is always accepted.
"""
