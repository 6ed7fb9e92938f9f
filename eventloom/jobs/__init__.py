"""One function per named query: ``(spark, tables_dir) -> DataFrame``.

Each job reads the stored tables under ``tables_dir`` and returns its result
lazily; nothing is collected to the driver.
"""
