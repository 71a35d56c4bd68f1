"""Pass/fail classifiers: candidate families, parameter search and model storage."""
