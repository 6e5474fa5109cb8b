"""Sources: the event log (Parquet or CSV) and raw landed CSV lines."""
