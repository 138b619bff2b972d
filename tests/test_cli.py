"""Jobs started from the command line."""

from __future__ import annotations

import pytest

from conftest import assert_same
from ridelake import tables
from ridelake.cli import main
from ridelake.streaming import rides


def test_clean_rides_from_the_command_line(spark, small_dir, scratch):
    tables.read_table(spark, small_dir, tables.MESSAGES).write.parquet(f"{scratch}/messages")
    for _ in range(2):
        main(["stream", "clean_rides", f"{scratch}/messages", f"{scratch}/checkpoint", "--folder", "--once",
              "--out", f"{scratch}/out", "--lookup", tables.table_path(small_dir, tables.ZONES)])
    assert_same(spark.read.parquet(f"{scratch}/out/rides"), small_dir, rides.STREAM_CLEAN_RIDES_SQL)


def test_streams_with_a_result_need_a_folder_for_it(capsys):
    with pytest.raises(SystemExit):
        main(["stream", "running_count", "broker:9092", "/checkpoint"])
    assert "running_count needs --out" in capsys.readouterr().err
