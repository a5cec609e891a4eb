"""Session set-up for running the jobs locally or on a cluster."""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "panelcast",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    b = SparkSession.builder
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    return (b.master(f"local[{cores}]").appName(app)
            .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.ui.enabled", "false")
            .config("spark.ui.showConsoleProgress", "false")
            .config("spark.driver.memory", "8g")
            .getOrCreate())
