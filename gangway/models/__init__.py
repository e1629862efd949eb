"""Preprocessing, training, hyperparameter search and scoring for the four classifier families."""
