"""Report sinks: headerless CSV folders named by report and run, and JSON lines.

Both write folders of part files, one per task, so writing stays parallel;
``eventloom.jobs.outputs.write_single_csv`` is the one-file variant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def report_path(out_dir: str, name: str, run_id: str) -> str:
    """``<out_dir>/<name>_<run_id>.csv``."""
    return f"{out_dir.rstrip('/')}/{name}_{run_id}.csv"


def write_csv(df: DataFrame, out_dir: str, name: str, run_id: str) -> str:
    """Write ``df`` as a headerless CSV folder ``<name>_<run_id>.csv``, replacing an earlier one."""
    path = report_path(out_dir, name, run_id)
    df.write.mode("overwrite").option("header", "false").csv(path)
    return path


def write_json(df: DataFrame, path: str) -> str:
    """Write ``df`` as JSON lines (dates as yyyy-MM-dd), replacing an earlier folder."""
    df.write.mode("overwrite").option("dateFormat", "yyyy-MM-dd").json(path)
    return path
