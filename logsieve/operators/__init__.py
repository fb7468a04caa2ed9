"""operators of logsieve."""
