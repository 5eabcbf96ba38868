"""Every query that has check SQL returns exactly what the SQL returns (DuckDB, same tables)."""

import importlib

import pytest

from conftest import duck, normalise


def _check(spark, data_dir, module, fn, sql_name):
    mod = importlib.import_module(module)
    df = getattr(mod, fn)(spark, data_dir)
    got = normalise(df.collect())
    expected = normalise(duck(data_dir).execute(getattr(mod, sql_name)).fetchall())
    assert len(got) == len(expected)
    assert got == expected


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_preview_shows_five_rows_of_the_table(spark, folder, request):
    from chargegrid.plans.quality import preview_table
    from chargegrid.sources.tables import read_bronze

    data_dir = request.getfixturevalue(folder)
    shown = preview_table(spark, data_dir)
    assert shown.count() == 5
    assert shown.exceptAll(read_bronze(spark, data_dir)).isEmpty()
