"""Jobs that extract, clean, load and validate the edit log."""
