"""Shared fixtures: one local Spark session and the stored test tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from switchboard.session import get_session

TABLES = [
    "call_legs", "abandoned_calls", "trade_numbers", "client_accounts", "mail_messages",
    "report_pages", "week_history", "logged_reports", "week_snapshots",
]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[4]", app_name="switchboard-tests", shuffle_partitions=4)
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(data_root().parent / "odd") if not (data_root() / "odd").exists() else str(data_root() / "odd")
