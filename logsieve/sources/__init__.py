"""sources of logsieve."""
