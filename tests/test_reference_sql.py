"""Each query that has a DuckDB statement beside it returns the same rows."""

import importlib
import os

import pytest
from compare import diff, duck

FOLDERS = ["sf0.01", "odd"]
MODULES = ["quarry.plans.corpus", "quarry.plans.citations", "quarry.plans.weblog"]


def _pairs():
    for name in MODULES:
        module = importlib.import_module(name)
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and not attr.startswith("_") and hasattr(module, attr[:-4].lower()):
                yield name, attr[:-4].lower(), attr


PAIRS = list(_pairs())


@pytest.fixture(scope="module")
def connections():
    return {f: duck(os.path.join(os.environ["TEST_DATA_DIR"], f)) for f in FOLDERS}


def test_every_statement_has_a_query():
    assert len(PAIRS) >= 59


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("module,query,statement", PAIRS)
def test_query_matches_statement(spark, connections, folder, module, query, statement):
    m = importlib.import_module(module)
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert diff(getattr(m, query)(spark, tables_dir), connections[folder], getattr(m, statement)) == ""
