"""Golden vectors for the column functions and single-family rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from buyoutcf.functions.daycount import days360
from buyoutcf.functions.parsing import lenient_date, lenient_double, loan_number, loan_number_lenient
from buyoutcf.functions.rounding import round_cents
from buyoutcf.operators.cashflows import redelivery_fee
from buyoutcf.operators.redelivery import redelivery_pl, reperforming_path

D = dt.date

DAYS360_GOLDEN = [
    (D(2021, 1, 31), D(2021, 2, 28), 28),
    (D(2020, 2, 29), D(2020, 3, 31), 30),
    (D(2021, 2, 28), D(2021, 3, 31), 30),
    (D(2021, 1, 30), D(2021, 1, 31), 0),
    (D(2020, 2, 28), D(2020, 3, 31), 33),
    (D(2021, 5, 31), D(2021, 5, 1), -29),
    (D(2020, 12, 15), D(2020, 12, 31), 16),
    (D(2021, 1, 1), D(2021, 2, 1), 30),
    (None, D(2021, 2, 1), None),
    (D(2021, 2, 1), None, None),
]


def test_days360_golden(spark):
    df = spark.createDataFrame(DAYS360_GOLDEN, "s date, e date, want int")
    got = df.select(days360(F.col("s"), F.col("e")).alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_round_cents_halves_to_even_on_the_scaled_double(spark):
    values = [(0.575, 0.57), (583.3333, 583.33), (0.125, 0.12), (0.135, 0.14), (-0.125, -0.12), (None, None)]
    df = spark.createDataFrame(values, "x double, want double")
    got = df.select(round_cents(F.col("x")).alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_accrued_interest_golden(spark):
    df = spark.createDataFrame([(30, 200000.0, 0.035)], "d int, upb double, pt double")
    got = df.select(round_cents(F.col("d") * F.col("upb") * F.col("pt") / 360).alias("a")).first().a
    assert got == 583.33


def test_redelivery_fee_golden(spark):
    # buy price, shared econ, redelivery investor, expected fee
    rows = [
        (102.0, 25.0, "TO", 300.0),
        (102.0, 0.0, "Goldman", 150.0),
        (98.0, 0.0, "TO", 300.0),
        (98.0, 0.0, None, 300.0),
        (98.0, 0.0, "Goldman", 0.0),
        (102.0, 0.0, "TO", 0.0),
        (100.0, 25.0, "TO", 0.0),
        (0.0, 25.0, "TO", 0.0),
        (None, 25.0, "TO", 0.0),
    ]
    df = spark.createDataFrame(rows, "bp double, se double, inv string, want double")
    got = df.select(redelivery_fee(F.col("bp"), F.col("se"), F.col("inv")).alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def _pipe_row(se, bp, loan_type="FHA30", status="Settled"):
    return ("1000000001", 200.0, 201.0, bp, se, dt.datetime(2021, 3, 10, 8, 0), "P1", "EBO", status, "CL",
            loan_type, D(2021, 3, 15), 103.0, "TO")


PIPE_DDL = (
    "Loan_Number string, Face_Amount double, Issue_Date_Balance double, Buy_Price double, Shared_Econ double, "
    "Ready_Date timestamp_ntz, Pool_Num string, Management string, Pool_Status string, Type_Dimension string, "
    "Loan_Type string, settled_date date, settled_price double, Other string"
)


def test_redelivery_premium_golden(spark):
    # face 200, issue balance 201, settled price 103 (thousands / percent)
    golden = [
        (0.0, 100.0, 1.00, 200000.0, 0.03, 6030.0),
        (25.0, 102.0, 0.02, 4000.0, 0.06, 12000.0),
        (50.0, 102.0, 0.02, 4000.0, 0.02, 4000.0),
        (75.0, 102.0, 0.02, 4000.0, 0.0, 0.0),
        (50.0, 98.0, -0.02, -4000.0, 0.0, 0.0),
        (25.0, 100.0, 0.0, 0.0, 0.0, 0.0),
    ]
    df = spark.createDataFrame([_pipe_row(se, bp) for se, bp, *_ in golden], PIPE_DDL)
    got = redelivery_pl(df).collect()
    assert len(got) == len(golden)
    for row, (_se, _bp, ipct, idlr, spct, sdlr) in zip(got, golden):
        assert row.investor_redelivery_premium_pct == pytest.approx(ipct)
        assert row.investor_redelivery_premium_dlr == pytest.approx(idlr)
        assert row.servicer_redelivery_premium_pct == pytest.approx(spct)
        assert row.servicer_redelivery_premium_dlr == pytest.approx(sdlr)
        assert row.repurchase_date_calc == D(2021, 3, 8)
        assert row.YearMonth == "202103"


def test_redelivery_keeps_only_settled_records(spark):
    df = spark.createDataFrame([_pipe_row(0.0, 100.0), _pipe_row(0.0, 100.0, status="Open")], PIPE_DDL)
    assert redelivery_pl(df).count() == 1


def test_reperforming_path(spark):
    types = [("FHA30MOD", "Mod"), ("fha30mod", "Mod"), ("VA30CVD ", "Cure"), ("VA30CURE", "Cure"),
             ("FHA15MODIFIED", "N/A"), ("FHA30", "N/A"), (None, "N/A")]
    df = spark.createDataFrame(types, "t string, want string")
    got = df.select(reperforming_path(F.col("t")).alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_lenient_double(spark):
    values = [("123.5", 123.5), (" 42 ", 42.0), ("0", 0.0), ("-1e3", -1000.0), ("n/a", None), ("", None),
              (None, None), ("NaN", None), ("Infinity", None), ("1.2.3", None)]
    df = spark.createDataFrame(values, "t string, want double")
    got = df.select(lenient_double(F.col("t")).alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_lenient_date(spark):
    values = [("2022-04-29", D(2022, 4, 29)), ("2022-04-29 00:00:00.000", D(2022, 4, 29)),
              ("2022-04-29 13:05:00", D(2022, 4, 29)), ("0", None), ("0.0", None), ("1900-00-00", None),
              ("2021-02-30", None), ("2021-3-4", None), ("junk", None), (None, None)]
    df = spark.createDataFrame(values, "t string, want date")
    got = df.select(lenient_date(F.col("t")).alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_loan_numbers(spark):
    values = [(" 8000001151", 8000001151, 8000001151), ("8000001151 ", 8000001151, 8000001151),
              ("8000001151.0", None, 8000001151), ("TBD", None, None), ("", None, None), (None, None, None)]
    df = spark.createDataFrame(values, "t string, strict bigint, lenient bigint")
    got = df.select(
        loan_number(F.col("t")).alias("a"), loan_number_lenient(F.col("t")).alias("b"), "strict", "lenient"
    ).collect()
    assert [(r.a, r.b) for r in got] == [(r.strict, r.lenient) for r in got]
