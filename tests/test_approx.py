"""The distinct-word estimate stays within 2% of the exact count."""

import pytest

from compare import data_dir, duck
from tideline.operators import words as W
from tideline.plans import words as plans

EXACT_SQL = """
WITH l AS (SELECT DISTINCT line_id, line FROM word_lines),
t AS (SELECT unnest(CASE WHEN line = '' THEN ['']
                         WHEN rtrim(line, ' ') = '' THEN CAST([] AS VARCHAR[])
                         ELSE string_split(rtrim(line, ' '), ' ') END) AS w FROM l)
SELECT count(DISTINCT w), count(*) FROM t"""


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_estimate_within_two_percent(spark, sf):
    root = data_dir(sf)
    exact, total = duck(root).execute(EXACT_SQL).fetchone()
    got = plans.approx_distinct_words(spark, root).first()
    assert got["total_tokens"] == total
    assert abs(got["distinct_words"] - exact) <= 0.02 * exact


def test_estimate_does_not_depend_on_partitioning(spark):
    words = W.tokens(plans.lines(spark, data_dir("sf0.01")))
    a = W.approx_distinct(words.repartition(1)).first()["distinct_words"]
    b = W.approx_distinct(words.repartition(13)).first()["distinct_words"]
    assert abs(a - b) <= 0.02 * max(a, b)
