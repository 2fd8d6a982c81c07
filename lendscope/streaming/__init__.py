"""Structured Streaming jobs that update their outputs incrementally as files arrive.

Each returns a configured ``DataStreamWriter``, so the caller chooses the trigger:
``run_available_now`` processes the available data and stops, while a processing-time trigger keeps
running. A job's checkpoint is stored next to its output, so it resumes when restarted with the
same folder.
"""
