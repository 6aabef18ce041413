"""Preparation of text for training language models: scans, classifiers, joins and formatting."""
