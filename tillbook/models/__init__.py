"""Prediction, segmentation and recommendation models trained on the cleaned tables."""
