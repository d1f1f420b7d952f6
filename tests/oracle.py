"""Running the library's reference SQL in DuckDB over the stored tables."""

from __future__ import annotations

import os
from collections import Counter
from importlib import resources

import duckdb

from conftest import _norm

TABLES = ("archived_events", "topic_messages", "shard_records", "rate_log",
          "publish_requests", "text_lines", "json_docs", "device_clock_checks")


def reference_sql(name: str) -> str | None:
    path = resources.files("pickpulse.plans") / "sql" / f"{name}.sql"
    return path.read_text() if path.is_file() else None


def sql_names() -> list[str]:
    folder = resources.files("pickpulse.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def duck_rows(sql: str, data_dir: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    return Counter(_norm(tuple(r)) for r in rows)
