"""Writers for documents and tables. Writes are idempotent: retrying one does not create duplicates."""
