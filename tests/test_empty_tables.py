"""Every query over a folder of empty tables runs and returns no or one summary row."""

import importlib
import inspect
import os

import pytest
from tables import SCHEMAS

MODULES = ["quarry.plans.corpus", "quarry.plans.citations", "quarry.plans.weblog", "quarry.plans.clients"]
ONE_ROW = {"approx_distinct_patents", "approx_distinct_words", "citation_line_counts", "log_line_counts"}


def _queries():
    for name in MODULES:
        module = importlib.import_module(name)
        for attr, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == name and params[:2] == ["spark", "tables_dir"] and not attr.startswith("_"):
                yield attr, fn


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty-tables"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name,query", list(_queries()), ids=lambda x: x if isinstance(x, str) else "")
def test_query_on_empty_tables(spark, empty_tables, name, query):
    rows = query(spark, empty_tables).collect()
    assert len(rows) == (1 if name in ONE_ROW else 0)
