"""DataFrame operators of the cold path, the live path and the reports."""
