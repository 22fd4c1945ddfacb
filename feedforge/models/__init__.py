"""Lightweight models trained on earlier exports and applied to later ones.

Each model has ``fit``, ``save``, ``load`` and ``predict``. Its job trains on the archive up to a cut-off,
saves the model under ``<output>/model``, scores the remaining data, and writes the held-out scores
of the model and a simple baseline to ``<output>/scores.json``.
"""
