"""streaming of logsieve."""
