"""functions of logsieve."""
