"""Toxicity by a chain of linear classifiers.

Categories are predicted one after the other: each model sees the words of a text and the
chances that the models before it gave. While learning, these chances come from models that
were fitted without the row in question, so later models see them as noisy as they will be.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import read_table, saved


def distinct_words(text: Column) -> Column:
    """The distinct lower-case words of a text; none for a null text."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+")
    return F.array_remove(F.array_distinct(words), "")


def _with_inputs(rows: DataFrame, earlier: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=["_words", *earlier], outputCol="_inputs").transform(rows)


def _with_chance(rows: DataFrame, model: LogisticRegressionModel, earlier: list[str], name: str) -> DataFrame:
    scored = model.transform(_with_inputs(rows, earlier))
    return scored.withColumn(name, vector_to_array("_chances")[1]).drop("_inputs", "_margins", "_chances", "_class")


@dataclass
class Chain:
    """The vocabulary, and one model per category in order. A chain that had no rows to learn from has
    neither, and gives every category no chance."""

    words: CountVectorizerModel | None
    categories: list[str]
    models: list[LogisticRegressionModel]

    def predict(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """`docs` with a chance between 0 and 1 in a column p_<category> per category."""
        if not self.words:
            return docs.withColumns({f"p_{category}": F.lit(0.0) for category in self.categories})
        rows, earlier = self.words.transform(docs.withColumn("_distinct", distinct_words(F.col(text_col)))), []
        for category, model in zip(self.categories, self.models, strict=True):
            rows = _with_chance(rows, model, earlier, f"p_{category}")
            earlier = [*earlier, f"p_{category}"]
        return rows.drop("_distinct", "_words")


def learn(
    labelled: DataFrame,
    categories: list[str],
    text_col: str = "text",
    id_col: str = "doc_id",
    sample_rows: int = 20_000,
    folds: int = 3,
    vocabulary: int = 20_000,
    penalty: float = 0.002,
) -> Chain:
    """Fit a chain over the 0/1 columns `categories` of `labelled`, in the order given.

    About `sample_rows` rows are used, chosen by a hash of their id, with whole texts. The
    penalty on absolute weights leaves weight only to words that tell, so that the many other
    words of a long text don't add up. Rows with a null label or id are left out. Of the words
    the `vocabulary` most common ones of the sample count that occur in at least 5 of its texts:
    rarer ones tell the models nothing that they could trust.
    """
    known = labelled.dropna(subset=[id_col, *categories])
    total = known.count()
    place = F.pmod(F.xxhash64(F.col(id_col)), F.lit(1_000_000))
    chosen = known.where(place < min(1.0, sample_rows / max(total, 1)) * 1_000_000)
    rows = chosen.select(
        distinct_words(F.col(text_col)).alias("_distinct"), F.pmod(F.xxhash64(F.col(id_col), F.lit(1)), F.lit(folds)).alias("_fold"), *[F.col(c).cast("double").alias(c) for c in categories]
    )
    rows = saved(rows)
    if rows.where(F.size("_distinct") > 0).isEmpty():
        return Chain(None, categories, [])
    counter = CountVectorizer(inputCol="_distinct", outputCol="_words", vocabSize=vocabulary, minDF=min(5, max(total, 1)), binary=True)
    words = counter.fit(rows)
    rows, earlier, models = words.transform(rows).drop("_distinct"), [], []
    for category in categories:
        fit = LogisticRegression(featuresCol="_inputs", labelCol=category, regParam=penalty, elasticNetParam=1.0, maxIter=25, tol=1e-4, rawPredictionCol="_margins", probabilityCol="_chances", predictionCol="_class").fit
        models.append(fit(_with_inputs(rows, earlier)))
        if category != categories[-1]:
            parts = []
            for fold in range(folds):
                model = fit(_with_inputs(rows.where(F.col("_fold") != fold), earlier))
                parts.append(_with_chance(rows.where(F.col("_fold") == fold), model, earlier, f"p_{category}"))
            rows = parts[0]
            for part in parts[1:]:
                rows = rows.unionByName(part)
            rows = saved(rows)
            earlier = [*earlier, f"p_{category}"]
    return Chain(words, categories, models)


def toxic_documents(spark: SparkSession, tables_dir: str, least: float = 0.3) -> DataFrame:
    """All documents whose chance of being toxic is at least `least`, with the chances of each
    category: low quality, learned first, then toxic."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    chain = learn(docs.join(labels, "doc_id"), ["low_quality", "toxic"])
    return chain.predict(docs).where(F.col("p_toxic") >= least).select("doc_id", "p_low_quality", "p_toxic")
