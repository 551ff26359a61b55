"""DataFrame to DataFrame operators of the statistics, cleaning and storage jobs."""
