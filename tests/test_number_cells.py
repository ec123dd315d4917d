"""Numbers of any length and exponent are typed from their digits."""

from decimal import Decimal

import pytest

from starloom.functions.cells import failure, to_decimal, to_int

INTEGERS = {
    "3.9": 3, "-3.9": -3, "1e3": 1000, "2e1": 20, "3.0": 3, "-0": 0, "007": 7, "1_000": 1000, ".9": 0,
    "2.9999999999999999999": 2, "2147483647.9999999999999999999": 2147483647, "-2147483648.5": -2147483648,
    "2147483648": None, "3000000000": None, "0." + "0" * 449 + "1e450": 1, "1" + "0" * 500 + "e-500": 1,
    "9" * 100_000: None, "0" * 100_000 + "5": 5, "1e-99999999999999999999": 0, "1e99999999999999999999": None,
    "0e99999999999999999999": 0, "abc": None, "1,5": None, None: None,
}
DECIMALS = {
    "4.125": "4.13", "-4.125": "-4.13", "0.005": "0.01", "0.00499999999999999999999": "0.00", "99999999.994": "99999999.99",
    "99999999.995": None, "1e-3": "0.00", "5e-3": "0.01", "12": "12.00", "0." + "0" * 449 + "1e450": "1.00",
    "9" * 100_000: None, "1e99999999999999999999": None, "NaN": None,
}


@pytest.mark.parametrize("text", ["integers", "decimals"])
def test_written_digits_decide(spark, text):
    wanted = INTEGERS if text == "integers" else {k: v and Decimal(v) for k, v in DECIMALS.items()}
    typed = to_int("t") if text == "integers" else to_decimal("t", 10, 2)
    rows = spark.createDataFrame([(t,) for t in wanted], "t string").select("t", typed.alias("n")).collect()
    assert {r.t: r.n for r in rows} == wanted


def test_a_number_too_long_for_its_column_is_out_of_range(spark):
    row = spark.createDataFrame([("9" * 100_000,)], "t string").select(failure("t", to_int("t")).alias("why")).first()
    assert row.why == "out of range"
