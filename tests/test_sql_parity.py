"""Each query with check SQL against DuckDB over the stored sf0.01 tables and the odd copy."""

import os

import pytest

from portolan.plans import association, classify, collection_audit, feed_quality, loading, sketches, traffic, vessel_days

from .conftest import assert_same_rows, data_root, duckdb_rows, spark_rows

MODULES = [traffic, vessel_days, feed_quality, association, collection_audit, loading, sketches, classify]
CASES = sorted(
    (m.__name__.rsplit(".", 1)[1], name[: -len("_SQL")].lower())
    for m in MODULES
    for name in dir(m)
    if name.endswith("_SQL") and not name.startswith("_") and name != "TYPED_POSITIONS_CTE_SQL"
    and name != "TEXT_RELATIONS_CTE_SQL" and hasattr(m, name[: -len("_SQL")].lower() + "_from_tables")
)
MODULE = {m.__name__.rsplit(".", 1)[1]: m for m in MODULES}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module, query", CASES)
def test_matches_sql(spark, module, query, folder):
    tables = os.path.join(data_root(), folder)
    m = MODULE[module]
    actual = spark_rows(getattr(m, f"{query}_from_tables")(spark, tables))
    assert_same_rows(actual, duckdb_rows(tables, getattr(m, f"{query.upper()}_SQL")))
