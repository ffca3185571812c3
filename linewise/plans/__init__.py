"""Ready-made queries over a folder of line tables, and end-to-end jobs.

Every query takes ``(spark, data_dir)``, where ``data_dir`` holds one
``<table>.parquet`` per table (``access_log``, ``call_log``, ``ledger_lines``,
``int_pairs``, ``text_lines``, ``scan_rules``), and returns a lazy DataFrame.
The tables are known to hold bad lines, so the queries skip them (and the
``*_rejects`` queries list them); the jobs in :mod:`linewise.plans.jobs` fail
on them by default.
"""
