"""Text file ingestion: preparing exports, landing them in the data lake, and validating deliveries."""
