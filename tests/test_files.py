"""Reading JSON arrays and delimited files by column name (rows made up here)."""

import pytest

from tessera.functions.cleaning import standardize_name


def test_no_break_space_stays_in_names(spark):
    frame = spark.createDataFrame([(" ann\t\u00a0lee  ray ",)], "n string")
    assert frame.select(standardize_name("n")).first()[0].endswith("\u00a0lee Ray")
