"""CSV extracts and the typed tables: what is kept, what is quarantined, and what a second load changes."""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from churnlens.plans import modelling
from churnlens.sources.tables import SCHEMAS
from tests.conftest import data_dir

ODD = data_dir("odd")
WHEN = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
TEXTS = ["plain", " lead", "trail ", " ", "", None, "a,b", 'q"q', '"', "l\nf", "c\rr", "cr\r\nlf", "back\\slash", "\\", '\\"',
         "tab\t", "#hash", "é😀", "'", '""']


def test_the_dashboard_extract_reads_back(spark, tmp_path):
    found = {r.customer_id: r.record for r in modelling.scored_extract_round_trip(spark, ODD, str(tmp_path / "out")).collect()}
    lines = [line for part in glob.glob(str(tmp_path / "out" / "part*.csv"))
             for line in open(part, newline="", encoding="utf-8").read().split("\n")[1:-1]]
    assert sorted(found.values()) == sorted(lines)
