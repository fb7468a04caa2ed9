"""plans of logsieve."""
