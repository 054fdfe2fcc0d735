"""Data quality checks for values changed by cleaning, rows dropped by the refresh, and anomalies."""
