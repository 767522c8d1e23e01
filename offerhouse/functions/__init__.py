"""Column expressions. All use Spark's built-in functions and run in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression to block predicate pushdown.

    When pushing a filter down, Spark inlines the expression at every reference to the column.
    It does not inline generator output, so this avoids re-evaluation without changing the value.
    """
    return explode(array(expr))
