"""Batch analyses of streaks.

The modules provide DataFrame transformations. A ``streaks`` argument is any table with the ten
streak columns, whether returned by ``find_streaks`` or written by a streaming job. ``queries`` runs
each analysis on a data directory, and ``sql`` holds the reference SQL for the expected results.
"""
