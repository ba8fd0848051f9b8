"""Sources: the survey tables and the raw CSV exports."""
