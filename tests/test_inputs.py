"""Ways to name tables and parameters, and merges that stop midway."""

from datetime import date
from decimal import Decimal

import pytest
from fleetgauge.functions import day, ntz


def test_month_day_year_parameters(spark):
    found = spark.range(1).select(day("6/3/2024"), day("12/31/2024"), day("2024-06-03"),
                                  ntz("6/3/2024 07:30:00").cast("string")).first()
    assert tuple(found) == (date(2024, 6, 3), date(2024, 12, 31), date(2024, 6, 3), "2024-06-03 07:30:00")
