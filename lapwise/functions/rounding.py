"""Round every floating-point value of a DataFrame, at any nesting depth, for display."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType, MapType, StructType


def _round(c: Column, dtype: DataType, digits: int) -> Column:
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.round(c, digits)
    if isinstance(dtype, StructType):
        if not any(_has_float(f.dataType) for f in dtype.fields):
            return c
        return F.when(c.isNotNull(), F.struct(*[
            _round(c.getField(f.name), f.dataType, digits).alias(f.name) for f in dtype.fields
        ]))
    if isinstance(dtype, ArrayType) and _has_float(dtype.elementType):
        return F.transform(c, lambda e: _round(e, dtype.elementType, digits))
    if isinstance(dtype, MapType) and _has_float(dtype.valueType):
        return F.transform_values(c, lambda _, v: _round(v, dtype.valueType, digits))
    return c


def _has_float(dtype: DataType) -> bool:
    if isinstance(dtype, (DoubleType, FloatType)):
        return True
    if isinstance(dtype, StructType):
        return any(_has_float(f.dataType) for f in dtype.fields)
    if isinstance(dtype, ArrayType):
        return _has_float(dtype.elementType)
    if isinstance(dtype, MapType):
        return _has_float(dtype.valueType)
    return False


def round_floats(df: DataFrame, digits: int = 2) -> DataFrame:
    """Round all float and double values, inside structs, arrays and maps too; other values unchanged."""
    return df.select(*[
        _round(F.col(f"`{f.name}`"), f.dataType, digits).alias(f.name) for f in df.schema.fields
    ])
