"""Null-safe key matching shared by the joins."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_list(cols: str | Sequence[str] | None) -> list[str]:
    if cols is None:
        return []
    if isinstance(cols, str):
        return [cols]
    return list(cols)


def prefixed(df: DataFrame, cols: Sequence[str], prefix: str) -> DataFrame:
    """Rename ``cols`` to ``prefix + col`` so both join sides stay unambiguous."""
    return df.select(*[F.col(c).alias(prefix + c) for c in cols],
                     *[c for c in df.columns if c not in cols])


def null_safe_match(left: DataFrame, right: DataFrame, cols: Sequence[str],
                    right_prefix: str) -> Column:
    """``left.c <=> right.(prefix+c)`` for every key column.

    Spark plans ``<=>`` keys as ordinary equi-join keys (a coalesced value
    plus a NULL flag), so these joins still hash-partition or broadcast.
    """
    conds = [left[c].eqNullSafe(right[right_prefix + c]) for c in cols]
    return reduce(lambda a, b: a & b, conds)


def with_keys_of(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """The rows whose key ``other`` has too (NULL matching NULL)."""
    keys = prefixed(other.select(key), [key], "_w_")
    return rows.join(keys, null_safe_match(rows, keys, [key], "_w_"), "left_semi")


def join_folded(rows: DataFrame, folded: DataFrame, key: str, by: Sequence[str] = (), how: str = "left") -> DataFrame:
    """Join ``rows`` onto ``folded``, which has at most one row per ``by`` and ``key``; NULL keys match NULL keys.

    ``by`` are dates, never NULL.  The join on known keys reuses the
    partitioning of the grouping that made ``folded``.  Rows without a key may
    be a large part of a table and would all go to one task, so they stay
    where they are and meet their one folded row per date by a broadcast.
    """
    cols = [*by, key]
    right = prefixed(folded, cols, "_f_")
    known = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"_f_{c}") for c in cols])
    unknown = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_f_{c}")) for c in cols])
    out = (rows.where(F.col(key).isNotNull()).join(right.where(F.col(f"_f_{key}").isNotNull()), known, how)
           .unionByName(rows.where(F.col(key).isNull())
                        .join(F.broadcast(right.where(F.col(f"_f_{key}").isNull())), unknown, how)))
    return out.drop(*[f"_f_{c}" for c in cols])


def _placeholder(data_type: T.DataType) -> Column:
    """A non-NULL value of ``data_type`` standing in for NULL next to the NULL flag."""
    if isinstance(data_type, T.DateType):
        return F.lit(dt.date(1970, 1, 1))
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.lit(dt.datetime(1970, 1, 1)).cast(data_type)
    if isinstance(data_type, T.StringType):
        return F.lit("")
    if isinstance(data_type, T.BooleanType):
        return F.lit(False)
    return F.lit(0).cast(data_type)


def encoded_key(df: DataFrame, cols: Sequence[str], prefix: str = "_k") -> tuple[list[Column], list[str]]:
    """Each key column as a NULL flag and a non-NULL value, named ``<prefix>n<i>`` and ``<prefix>v<i>``.

    Plain equality on these pairs is ``<=>`` on the key.  Grouping by them
    and then joining on them lets the join reuse the grouping's hash
    partitioning, where grouping by the raw key and joining with ``<=>``
    shuffles the grouped side a second time.
    """
    out, names = [], []
    for i, c in enumerate(cols):
        zero = _placeholder(df.schema[c].dataType)
        out += [F.col(c).isNull().alias(f"{prefix}n{i}"), F.coalesce(F.col(c), zero).alias(f"{prefix}v{i}")]
        names += [f"{prefix}n{i}", f"{prefix}v{i}"]
    return out, names
