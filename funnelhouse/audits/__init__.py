"""Data quality audits for records that loads skip, miss, overwrite or leave stale."""
