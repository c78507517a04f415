"""Training, scoring and analysis of detectors."""
