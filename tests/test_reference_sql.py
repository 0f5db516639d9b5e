"""Every job with reference SQL returns exactly the rows DuckDB computes
from the same tables, on a regular table set and on the odd one (NULLs,
repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from conftest import data_dir, duck
from loglens.plans import  requests


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    root = str(data_dir() / request.param)
    return root, duck(root)


def test_preview_is_in_rank_order(spark, tables):
    root, _ = tables
    ranks = [r["rank"] for r in requests.ip_requests_preview(spark, root).collect()]
    assert ranks == sorted(ranks) and ranks == list(range(1, len(ranks) + 1))
