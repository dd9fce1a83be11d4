"""Structured Streaming jobs that keep the lake, the star schema and small summary tables up to date.

Late-arriving rows are always attributed to their ``file_date``, so no job uses a watermark. Long-lived state is
stored in Parquet tables, and each batch reads only the dates or keys it affects. Every job resumes from its
checkpoint, and replaying a batch is idempotent.
"""
