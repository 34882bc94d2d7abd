"""Options of the parallel relational read (no database is started here)."""

import pytest

from shelfwatch.schemas import RAW_SKU
from shelfwatch.sources.jdbc import custom_schema, split_options


def test_custom_schema_declares_the_raw_layout_in_order():
    text = custom_schema(RAW_SKU)
    assert text.startswith("kid BIGINT, type2 STRING, gid BIGINT")
    assert text.endswith("tid2 BIGINT, tid3 BIGINT")
    assert "date INT" in text


def test_split_options_shape_ranges_only():
    opts = split_options("sku", "kid", 10, 5, 4)
    assert opts == {"dbtable": "sku", "partitionColumn": "kid", "lowerBound": "5", "upperBound": "10",
                    "numPartitions": "4"}
    assert split_options("sku", "kid", 7, 7, 2)["upperBound"] == "8"
    with pytest.raises(ValueError):
        split_options("sku", "kid", 1, 2, 0)
