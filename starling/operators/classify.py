"""Star-rating prediction from review text with Spark ML.

Headline and body are tokenised, hashed into term frequencies, weighted by IDF and fed to a
multinomial logistic regression; all of it trains and scores as distributed Spark ML stages. The
predicted rating is the median of the predicted class distribution, which minimises the expected
absolute error.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.session import materialize

TEXT_FEATURES = 1 << 18
RATINGS = 5


def _text(df: DataFrame) -> DataFrame:
    return df.withColumn("_text", F.concat_ws(" ", F.coalesce("review_headline", F.lit("")),
                                              F.coalesce("review_body", F.lit(""))))


def rating_model(train: DataFrame, max_iter: int = 50, reg: float = 0.3) -> PipelineModel:
    """Fit the text pipeline on rows with star_rating 1..5.

    Fitting reads the rows several times, so their hashed term frequencies are stored once, and texts are split once.
    """
    words = PipelineModel([
        # Split on white space and sentence punctuation; symbol runs such as star glyphs stay tokens.
        RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"[\s.,;:!?()\[\]\"<>/]+", toLowercase=True),
        NGram(n=2, inputCol="_words", outputCol="_pairs"),
        SQLTransformer(statement="SELECT *, concat(_words, _pairs) AS _tokens FROM __THIS__"),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=TEXT_FEATURES),
    ])
    weights = Pipeline(stages=[
        IDF(inputCol="_tf", outputCol="_features", minDocFreq=2),
        LogisticRegression(featuresCol="_features", labelCol="_label", family="multinomial",
                           maxIter=max_iter, regParam=reg, elasticNetParam=0.0),
    ])
    data = _text(train).withColumn("_label", (F.col("star_rating") - 1).cast("double"))
    fitted = weights.fit(materialize(words.transform(data).select("_tf", "_label")))
    return PipelineModel([*words.stages, *fitted.stages])


def median_class(probability: Column) -> Column:
    """1-based rating whose cumulative predicted probability first reaches one half."""
    p = vector_to_array(probability)
    cum = F.transform(F.sequence(F.lit(1), F.size(p)),
                      lambda i: F.aggregate(F.slice(p, 1, i), F.lit(0.0), lambda a, x: a + x))
    return F.array_position(F.transform(cum, lambda c: c >= 0.5), True).cast("int")


def predict_ratings(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(_text(rows))
    return scored.withColumn("predicted_rating", median_class(F.col("probability")))


def holdout_split(df: DataFrame, key: str = "review_id", suffixes: str = "ABCDEF") -> tuple[DataFrame, DataFrame]:
    """Rows whose key ends in one of `suffixes` are held out; the rest train."""
    held = F.substring(F.col(key), -1, 1).isin(*suffixes)
    return df.where(~held), df.where(held)
