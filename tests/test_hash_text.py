"""Hash values on the real feed against a Python rendering of Java doubles."""

import decimal
import math

import pytest

from compare import data_dir
from tideline.operators import readings as R
from tideline.plans import sensors


def java_double(x: float) -> str:
    """Shortest round-trip digits, Java style: 12.0, 5.0E-4, 1.0E7, NaN."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    digits_t = decimal.Decimal(repr(abs(x))).normalize().as_tuple()
    digits = "".join(map(str, digits_t.digits))
    point = len(digits) + digits_t.exponent        # position of the decimal point
    if 1e-3 <= abs(x) < 1e7:
        if point <= 0:
            return f"{sign}0.{'0' * -point}{digits}"
        if point >= len(digits):
            return f"{sign}{digits}{'0' * (point - len(digits))}.0"
        return f"{sign}{digits[:point]}.{digits[point:]}"
    mantissa = digits[0] + "." + (digits[1:] or "0")
    return f"{sign}{mantissa}E{point - 1}"


@pytest.mark.parametrize("x, text", [(12.0, "12.0"), (0.0005, "5.0E-4"), (1e7, "1.0E7"),
                                     (31.80018327300259, "31.80018327300259"),
                                     (-0.02, "-0.02"), (123456.7, "123456.7"),
                                     (1.5e-10, "1.5E-10")])
def test_java_double_rendering(x, text):
    assert java_double(x) == text


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_hash_values_match_brute_force(spark, sf):
    got = {r["field"]: r["value"] for r in sensors.sensor_hash_sink(spark, data_dir(sf)).collect()}
    readings = R.parse_readings(sensors.records(spark, data_dir(sf))).collect()
    latest = {}
    for r in readings:
        if r["id"] not in latest or r["offset"] > latest[r["id"]]["offset"]:
            latest[r["id"]] = r
    want = {i: f"SensorReading({i},{r['ts']},{java_double(r['temperature'])})"
            for i, r in latest.items()}
    assert got == want
