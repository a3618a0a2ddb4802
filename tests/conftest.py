import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from pettyledger.session import build_session

TABLES = ["ledger_entries", "account_master", "category_master", "import_rows", "edit_sessions",
          "edit_rows", "book_lines", "portal_lines", "sheet_rows"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "pettyledger-tests", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def duck_views(folder: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def data_folder(root: str, name: str) -> str:
    """A data folder under TEST_DATA_DIR; tests on an absent folder are skipped."""
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"{name} tables not present under TEST_DATA_DIR")
    return path
