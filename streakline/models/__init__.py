"""Prediction and clustering models trained on the trip archive.

``queries`` runs each model on a data directory.
"""
