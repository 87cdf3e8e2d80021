"""Reports on data quality, labels, regimes and model inputs."""
