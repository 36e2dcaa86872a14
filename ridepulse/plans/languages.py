"""Languages of rating comments, told by the words that each language lists."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.plans.integrity import SCORE_RANGE

UNKNOWN = "unknown"


def _composed(texts: pa.Array) -> pa.Array:
    """Accented letters as one character each, however they were stored; Spark has no function for it."""
    return pc.utf8_normalize(texts, form="NFC")


def _folded(text: Column) -> Column:
    return F.arrow_udf(_composed, "string")(F.lower(text))


def rating_comment_languages(ratings: DataFrame, language_words: DataFrame) -> DataFrame:
    """Comments per score band and language, with their share of the band's comments.

    A comment has the language that lists most of its words, each counted as often as it occurs. It is
    ``unknown`` if no language lists any, or several list as many.
    """
    band = F.when(F.col("score").between(*SCORE_RANGE), F.col("score").cast("string")).otherwise("invalid")
    comments = ratings.where(F.col("comment").rlike(r"\P{IsWhite_Space}")).select("rating_id", band.alias("score_band"), "comment")
    around = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"
    listed = language_words.select("language", _folded(F.regexp_replace("word", around, "")).alias("word")).distinct()
    # A comment's equal words are counted before they meet the lists.
    words = comments.select("rating_id", F.explode(F.regexp_extract_all(_folded(F.col("comment")), F.lit(r"[\p{L}\p{M}]+"), F.lit(0))).alias("word"))
    counted = words.groupBy("rating_id", "word").agg(F.count(F.lit(1)).alias("n"))
    scores = counted.join(listed, "word").groupBy("rating_id", "language").agg(F.sum("n").alias("n"))
    # At most one entry for each language.
    ranked = scores.groupBy("rating_id").agg(F.sort_array(F.collect_list(F.struct("n", "language")), asc=False).alias("ranked"))
    tied = F.coalesce(F.get("ranked", F.lit(0))["n"] == F.get("ranked", F.lit(1))["n"], F.lit(False))
    told = ranked.select("rating_id", F.when(~tied, F.get("ranked", F.lit(0))["language"]).alias("language"))
    found = comments.select("rating_id", "score_band").join(told, "rating_id", "left").groupBy(
        "score_band", F.coalesce("language", F.lit(UNKNOWN)).alias("language")
    ).agg(F.count(F.lit(1)).alias("comments"))
    bands = found.groupBy("score_band").agg(F.sum("comments").alias("_all"))
    return found.join(bands, "score_band").select("score_band", "language", "comments", (F.col("comments") / F.col("_all")).alias("share"))


# Reference query (DuckDB).

RATING_COMMENT_LANGUAGES_SQL = r"""
WITH c AS (
  SELECT rating_id, CASE WHEN score BETWEEN 1 AND 5 THEN score::VARCHAR ELSE 'invalid' END AS score_band,
         regexp_extract_all(nfc_normalize(lower(comment)), '[\p{L}\p{M}]+') AS words
  FROM ratings WHERE regexp_matches(comment, '[^\s\p{Z}\x0B\x{85}]')
),
l AS (SELECT DISTINCT language, nfc_normalize(lower(regexp_replace(word, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) AS word FROM language_words),
s AS (
  SELECT rating_id, language, count(*) AS n FROM (SELECT rating_id, unnest(words) AS word FROM c) JOIN l USING (word) GROUP BY ALL
),
best AS (
  SELECT rating_id, CASE WHEN count(*) = 1 THEN min(language) ELSE 'unknown' END AS language
  FROM s WHERE n = (SELECT max(n) FROM s o WHERE o.rating_id = s.rating_id) GROUP BY rating_id
)
SELECT score_band, coalesce(language, 'unknown') AS language, count(*)::BIGINT AS comments,
       count(*) / sum(count(*)) OVER (PARTITION BY score_band) AS share
FROM c LEFT JOIN best USING (rating_id) GROUP BY 1, 2
"""
