"""Data sources and sinks: archive tables, workbooks, folders and keyed stores."""
