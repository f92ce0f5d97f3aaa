"""Reading landed logs, reading logs as tables, and writing results."""
