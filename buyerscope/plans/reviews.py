"""What reviewers write."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerscope.functions import numeric as N
from buyerscope.functions import sqltext as S
from buyerscope.sources.tables import ShopTables

#: Letters and combining marks, so that an accent counts in both written forms.
WORD = r"[\p{L}\p{M}]+"


def review_words(t: ShopTables) -> DataFrame:
    """How many negative (score 1-2) and positive (4-5) reviews contain each word.

    Case is ignored, accents are kept. A word counts once per review, and rows equal in
    every column are one review.
    """
    reviews = t.order_reviews.where("review_score <= 2 or review_score >= 4").distinct()
    words = F.concat(*[F.regexp_extract_all(F.lower(F.coalesce(c, F.lit(""))), F.lit(WORD), F.lit(0)) for c in ("review_comment_title", "review_comment_message")])
    counts = (
        reviews.select("review_score", F.explode(F.array_distinct(words)).alias("word"))
        .groupBy("word")
        .agg(F.count_if(F.col("review_score") <= 2).alias("negative_reviews"), F.count_if(F.col("review_score") >= 4).alias("positive_reviews"))
    )
    share = N.percent(F.col("negative_reviews"), F.col("negative_reviews") + F.col("positive_reviews"))
    return counts.select("word", "negative_reviews", "positive_reviews", share.alias("negative_pct"))


REVIEW_WORDS_SQL = rf"""
WITH r AS (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM order_reviews WHERE review_score <= 2 OR review_score >= 4)),
w AS (
    SELECT DISTINCT id, review_score,
           unnest(regexp_extract_all(lower(coalesce(review_comment_title, '') || ' ' || coalesce(review_comment_message, '')), '{WORD}')) AS word
    FROM r
),
c AS (SELECT word, count(*) FILTER (review_score <= 2) AS negative_reviews, count(*) FILTER (review_score >= 4) AS positive_reviews FROM w GROUP BY word)
SELECT word, negative_reviews, positive_reviews, {S.pct("negative_reviews", "negative_reviews + positive_reviews")} AS negative_pct FROM c
"""
