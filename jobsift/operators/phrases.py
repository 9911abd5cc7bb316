"""Match a table of phrases against full texts using joins on tokens."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, posexplode_outer, size

from jobsift.functions.text import tokens
from jobsift.operators.parallel import lookup


def find_phrases(
    texts: DataFrame, text_col: str, phrases: DataFrame, phrase_col: str
) -> DataFrame:
    """Return one row per phrase match, with the other columns of both inputs and the first token's `position`.

    A phrase matches where its tokens appear consecutively, ignoring case and separators. Each token of a text
    is first joined to the lengths of the phrases that start with it, then the n-gram of each length is joined
    to the phrases. This avoids join fan-out when many phrases share a first token.
    """
    phrase_ngrams = (
        phrases.withColumn("stretch", tokens(phrase_col))
        .drop(phrase_col)
        .filter(size("stretch") > 0)
    )
    lengths = phrase_ngrams.groupBy(col("stretch")[0].alias("word")).agg(
        collect_set(size("stretch")).alias("lengths")
    )
    # Cap each token's lookahead to limit the shuffle size if the phrase table is too large to broadcast.
    max_phrase_length = phrase_ngrams.agg(F.max(size("stretch"))).scalar()
    words = (
        texts.withColumn("words", tokens(text_col))
        .select("*", posexplode_outer("words").alias("position", "word"))
        .withColumn("ahead", F.slice("words", col("position") + 1, max_phrase_length))
        .drop(text_col, "words")
    )
    candidate_ngrams = (
        lookup(words, lengths, "word")
        .withColumn("length", explode("lengths"))
        .withColumn("stretch", F.slice("ahead", 1, col("length")))
    )
    return candidate_ngrams.join(phrase_ngrams, "stretch").drop(
        "word", "ahead", "lengths", "length", "stretch"
    )
