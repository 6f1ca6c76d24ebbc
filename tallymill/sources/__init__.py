"""Input table definitions, file and database readers, job outputs and stored tables."""
