"""Data quality reports for the inputs: trip files, the trip topic and the archive.

``queries`` runs each report on a data directory, and ``sql`` defines the expected results.
"""
