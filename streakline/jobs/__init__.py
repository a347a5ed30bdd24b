"""Batch jobs that publish, load or maintain stored data.

``queries`` runs the jobs that read tables from a data directory, and ``sql`` defines their expected
results. Jobs that read raw input files are run from the command line.
"""
