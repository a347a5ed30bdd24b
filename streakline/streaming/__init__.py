"""Structured Streaming jobs on the trip topic.

Every job can run until stopped or process the available input once, and resumes from its state
directory. ``queries`` runs each job over the archived topic in a data directory, and ``sql``
defines the expected output.
"""
