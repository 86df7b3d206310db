"""Statistical models fitted on the hourly means of all stations."""
