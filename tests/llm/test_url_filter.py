"""URLs that few others resemble are blocked too, however large the table."""

from pyspark.sql import functions as F

from tideline.llm import url_filter


def test_rare_blocked_urls_stay_blocked(spark):
    # invented URLs: 30 blocked ones, or 0.075%, share a word or a pair of words
    usual = spark.range(40_000).select(F.concat(F.lit("http://shop.com/"), F.when(F.col("id") % 2 == 0, "red/").otherwise("shoe/"), "id").alias("url"))
    few = [f"http://ads.shop.com/zwurk/{i}" for i in range(15)] + [f"http://ads.shop.com/red/shoe/{i}" for i in range(15)]
    asked = {"http://b.com/zwurk": ("block", ["zwurk"]), "http://b.com/red/shoe": ("block", ["red", "shoe"]),
             "http://casino.win/": ("block", None), "http://b.com/red": ("allow", None)}
    pages = usual.union(spark.createDataFrame([(u,) for u in [*few, *asked]], "url string")).select(F.col("url").alias("page_id"), "url")
    found = url_filter.judge_urls(pages, {"net/": "block"}, ("ads", "casino")).filter(F.col("page_id").isin(*few, *asked)).collect()
    assert {r.page_id: (r.verdict, r.tokens) for r in found if r.page_id in asked} == asked
    assert {r.verdict for r in found if r.page_id in few} == {"block"}
