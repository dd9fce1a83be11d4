"""The persisted star schema: tables, load jobs, views and data repairs."""
