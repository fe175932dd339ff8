"""Readers: mailbox tables, MIME trees, arrival notifications and export files."""
