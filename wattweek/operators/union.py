"""Combining sample sets that carry different channels."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattweek.sources.schemas import SAMPLE_SCHEMA

_NUMERIC_RANK = {
    T.ByteType: 0,
    T.ShortType: 1,
    T.IntegerType: 2,
    T.LongType: 3,
    T.FloatType: 4,
    T.DoubleType: 5,
}


def _wider(a: T.DataType, b: T.DataType) -> T.DataType:
    ra, rb = _NUMERIC_RANK.get(type(a)), _NUMERIC_RANK.get(type(b))
    if ra is None or rb is None:
        if a != b and not isinstance(a, T.NullType) and not isinstance(b, T.NullType):
            raise TypeError(f"cannot combine {a.simpleString()} with {b.simpleString()}")
        return b if isinstance(a, T.NullType) else a
    if ra >= 4 or rb >= 4:
        return T.DoubleType()
    return a if ra >= rb else b


def merge_channel_sets(
    frames: Sequence[DataFrame], base: T.StructType = SAMPLE_SCHEMA
) -> DataFrame:
    """All rows of all frames, matched by column name, as a multiset.

    A channel missing from a frame is null for its rows. A channel that is an
    integer in one frame and a real number in another comes out as double.
    Columns are ordered as in ``base`` and then in order of first appearance.
    """
    types: dict[str, T.DataType] = {}
    order: list[str] = [f.name for f in base.fields]
    for df in frames:
        for field in df.schema.fields:
            if field.name not in order:
                order.append(field.name)
            types[field.name] = (
                _wider(types[field.name], field.dataType) if field.name in types else field.dataType
            )
    for field in base.fields:
        types.setdefault(field.name, field.dataType)

    def conform(df: DataFrame) -> DataFrame:
        have = set(df.columns)
        return df.select(
            *[
                (F.col(n) if n in have else F.lit(None)).cast(types[n]).alias(n)
                for n in order
            ]
        )

    return reduce(lambda x, y: x.unionByName(y), [conform(df) for df in frames])
