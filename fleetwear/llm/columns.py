"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    lit,
    log2,
    sequence,
    size,
    struct,
    transform,
    when,
)


def to_column(name_or_column: Column | str) -> Column:
    return col(name_or_column) if isinstance(name_or_column, str) else name_or_column


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it repeatedly or in nested lambdas."""
    return transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum, by stride doubling.

    This takes O(n log n) steps, whereas appending to an accumulator would copy O(n^2) elements.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array) + 1).cast("int")), array, scan_step
        )

    return bind_once(values, scan)


def pack(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest all columns in a `row` struct and add `temp_cols`, avoiding name collisions between the two."""
    return df.select(
        struct("*").alias("row"),
        *[value.alias(name) for name, value in temp_cols.items()]
    )


def unpack_columns(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the columns nested by `pack` and append `result_cols`, replacing same-named columns in place."""
    restored_cols = [
        result_cols.pop(name.lower(), col("row")[name]).alias(name)
        for name in df.schema["row"].dataType.names
    ]
    return df.select(
        *restored_cols, *[value.alias(name) for name, value in result_cols.items()]
    )
