"""Readers and writers: stored tables, landed documents, raw document files,
the release calendar and tab-separated exports."""
