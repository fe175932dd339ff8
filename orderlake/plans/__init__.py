"""Whole jobs over a data folder: each function takes (spark, data_dir) and returns a DataFrame.

The folder holds one Parquet table per input (``export_rows``, ``gold_orders``,
``live_items``, ``mailbox_messages``, ``arrival_events``, ``export_files``). Jobs that
publish a table write it under the session's checkpoint folder and return what was
written, read back, so downstream work starts from stored data rather than lineage.
"""
