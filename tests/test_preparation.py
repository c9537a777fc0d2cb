"""Tests for the preparation jobs on a worked example. All rows, including the malformed ones, are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from pledgecast.functions.numbers import try_parse_int
from pledgecast.operators.cleaning import clean_campaigns
from pledgecast.schemas import (
    PREPARED_COLUMNS,
    RAW_CAMPAIGNS,
    STRING,
    SchemaError,
    build_schema,
)
from tests.odd_rows import HEADER, make_raw_campaign
from tests.support import create_dataframe, get_physical_plan, collect_records

RAW_CSV = f"""{HEADER}
p1,Solar Lamp,A lamp for CAMPING,1000.9,solar-lamp,False,US,USD,1422748800,1422748800,1419206400,1420070400,25,1
p2,Night Jazz,"Live, on vinyl",500.0,night-jazz,False,GB,GBP,1421366400,1421366400,1420156740,1420156860,3,0
p3,Quoted,"The ""big"", loud show",200.0,quoted,False,US,USD,1422748800,1422748800,1419206400,1420070400,7,1
p4,No Blurb,,50.0,no-blurb,True,CA,CAD,1420934400,1420934400,1420070400,1420070400,0,0
p5,Blanks,Missing values,,blanks,False,,,,1422748800,1419206400,1420070400,1,0
p6,Backwards,Café déjà vu,abc,backwards,False,FR,EURO,1422748800,1422748800,1420243200,1420070400,12,1
"""
EXPECTED_PREPARED_ROWS = [
    ("p1", 1, "solar lamp a lamp for camping solar-lamp", 31, 10, 1000, "US", "USD"),
    ("p2", 0, "night jazz live, on vinyl night-jazz", 14, 1, 500, "GB", "GBP"),
    ("p3", 1, 'quoted the "big", loud show quoted', 31, 10, 200, "US", "USD"),
    ("p4", 0, None, 10, 0, 50, "CA", "CAD"),
    ("p5", 0, "blanks missing values blanks", -1, 10, -1, "unknown", "unknown"),
    ("p6", 1, "backwards café déjà vu backwards", 31, -2, -1, "FR", "unknown"),
]


@pytest.fixture
def export(tmp_path):
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "campaigns.csv").write_text(RAW_CSV, encoding="utf-8")
    return tmp_path / "export"


def test_cleaning_passes_unknown_columns_through_without_a_shuffle(spark):
    raw_df = create_dataframe(
        spark, [make_raw_campaign(goal="abc")], RAW_CAMPAIGNS
    ).withColumn("source.name", lit("web"))
    cleaned_df = clean_campaigns(raw_df, missing_number=None)
    assert cleaned_df.columns == ["source.name", *PREPARED_COLUMNS]
    assert collect_records(cleaned_df)[0]["goal"] is None
    assert "Exchange" not in get_physical_plan(cleaned_df)


def test_try_parse_int_truncates_decimals_and_returns_null_for_invalid_input(spark):
    expected = {
        "20": 20,
        "1000.9": 1000,
        "-3.7": -3,
        "7.": 7,
        "+4": 4,
        "-2147483648.9": -(2**31),
    }
    expected |= dict.fromkeys(
        ["abc", "", "1e3", ".5", " 12 ", "12\n", "３", "3000000000", None]
    )
    input_df = create_dataframe(
        spark, [{"text": text} for text in expected], build_schema(text=STRING)
    )
    assert (
        dict(input_df.select("text", try_parse_int(col("text"))).collect()) == expected
    )
