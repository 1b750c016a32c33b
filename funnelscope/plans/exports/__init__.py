"""File-based jobs that read exported CSV reports and workbooks."""
