"""Every query with reference SQL returns exactly the SQL's rows (as a multiset)."""

import pytest
from support import assert_same_rows, data_dir

from shelfwatch import queries
from shelfwatch.plans.reference_sql import by_query

SQL = by_query()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    assert_same_rows(getattr(queries, name)(spark, root), SQL[name], root)
