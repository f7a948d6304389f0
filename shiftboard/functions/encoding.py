"""JSON encodings of reports and result rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keep null fields as the literal null instead of dropping the key.
KEEP_NULLS = {"ignoreNullFields": "false"}


def encode_report(machine: Column, failure: Column, posx: Column, posy: Column, seconds: Column) -> Column:
    """``{"machine":M,"failure":F,"posx":X,"posy":Y,"timestamp":T}``: fixed key order, no spaces."""
    return F.to_json(
        F.struct(
            machine.cast("int").alias("machine"),
            failure.cast("int").alias("failure"),
            posx.cast("int").alias("posx"),
            posy.cast("int").alias("posy"),
            seconds.cast("bigint").alias("timestamp"),
        ),
        KEEP_NULLS,
    )


def json_array_of(struct_col: Column, order_field: str) -> Column:
    """Aggregate: JSON array of the group's structs ordered by ``order_field``, nulls kept."""
    return F.to_json(
        F.array_sort(
            F.collect_list(struct_col),
            lambda a, b: F.when(a[order_field] < b[order_field], -1)
            .when(a[order_field] > b[order_field], 1)
            .otherwise(0),
        ),
        KEEP_NULLS,
    )
