"""Writers for files, stored tables and the CRM."""
