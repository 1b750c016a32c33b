"""Maintenance jobs for the rate records published to the CRM."""
