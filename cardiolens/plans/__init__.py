"""Jobs over the cardiac exam tables, each a function of (spark, folder) returning a DataFrame.

The folder holds the Parquet tables ``heart_exams``, ``intake_lines``,
``scoring_requests``, ``prediction_log``, ``sites`` and ``code_domains``.
"""
