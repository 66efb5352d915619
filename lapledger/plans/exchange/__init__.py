"""CSV ingestion of results and race calendars, and export of result listings."""
