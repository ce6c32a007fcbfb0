"""Reports for researchers, built on the metrics."""
