"""Control and inspect the physical plans that a job executes."""

import contextlib
import io
import re
from typing import NamedTuple

from pyspark.sql import DataFrame

from fleetlens.operators.joins import BROADCAST_BYTES_CONF, SLICE_ROWS_CONF

# Force the large-data code paths: disable input broadcasts and lower the hot-key threshold to a few rows.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_BYTES_CONF: "0",
    SLICE_ROWS_CONF: "8",
}


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan. After an action on this same DataFrame object, this is the final AQE plan."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def record_written_plans(spark, monkeypatch) -> list[str]:
    """Return a list that captures the physical plan of each subsequent write, including intermediate tables."""
    plans = []
    df_class = type(spark.range(0))
    original_write = df_class.write.fget

    def write(df: DataFrame):
        plans.append(get_physical_plan(df))
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(write))
    return plans


def get_scan_schemas(plans: list[str], dir_name: str) -> list[str]:
    """The schema that each scan of a folder reads. ``spark.sql.maxMetadataStringLength`` must fit the whole path."""
    return re.findall(
        rf"FileScan .*/{dir_name}[]/].*ReadSchema: (.*)", "\n".join(plans)
    )


class Exchange(NamedTuple):
    kind: str
    size: float
    rows: float


def record_exchanges(spark, monkeypatch) -> list[Exchange]:
    """Return a list that captures each ``Shuffle`` and ``Broadcast`` of subsequent writes, with byte and row counts."""
    exchanges, units = [], ["B", "KiB", "MiB", "GiB"]
    stage_pattern = r"(Shuffle|Broadcast)QueryStage \(\d+\), Statistics\(sizeInBytes=(\S+) (\w+), rowCount=([^),]+)"
    df_class = type(spark.range(0))
    original_write = df_class.write.fget

    def write(df: DataFrame):
        df.collect()
        for kind, size, unit, row_count in re.findall(
            stage_pattern, get_physical_plan(df, "formatted")
        ):
            exchanges.append(
                Exchange(
                    kind, float(size) * 1024 ** units.index(unit), float(row_count)
                )
            )
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(write))
    return exchanges
