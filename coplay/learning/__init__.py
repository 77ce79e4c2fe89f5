"""Trained models. Fitting produces a small parameter table, which is the only state needed for inference."""
