"""The negativity classifier: text chain, hashed TF-IDF and logistic regression.

The fitted model is one MLlib ``PipelineModel``:

    LemmaChain -> HashingTF(2048) -> IDFModel -> StringIndexerModel -> LogisticRegressionModel

``LemmaChain`` is a Python transformer whose settings (alphabet, stop list and the lexicon
itself) are saved inside the model's folder.  A copy of that folder is all that scoring
needs, and scoring always runs the same text settings as training.  Training starts from the prepared
corpus (lemmas already computed and stored), so the fits never redo text work.

Labels are numbered by StringIndexer (falling frequency, ties as text), so the
negative class is looked up by its label ``0``, never assumed to be index 1.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark import keyword_only
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import IDF, HashingTF, IDFModel, StringIndexer, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlens.functions.hashing import NUM_FEATURES
from commentlens.functions.text import DEFAULT_ALPHABET
from commentlens.operators.comments import with_lemmas
from commentlens.operators.scoring import BucketModel
from commentlens.session import materialize

NEGATIVE_LABEL = "0"
REG_PARAM = 0.01
MAX_ITER = 10_000
# Convergence tolerance of L-BFGS; tight enough that the gradient of the
# objective is far below 1e-5 at the returned weights.
TOL = 1e-10


class LemmaChainWriter(DefaultParamsWriter):
    """Writes the settings, and the lexicon beside them."""

    def saveImpl(self, path: str) -> None:
        lexicon = self.instance.getOrDefault("lexiconPath")
        super().saveImpl(path)
        self.sparkSession.read.parquet(lexicon).write.parquet(os.path.join(path, "lexicon"))


class LemmaChainReader(DefaultParamsReader):
    """Reads the settings; the lexicon is the one in the same folder, wherever that lies now."""

    def load(self, path: str) -> LemmaChain:
        return super().load(path)._set(lexiconPath=os.path.join(path, "lexicon"))


class LemmaChain(Transformer, HasInputCol, HasOutputCol, MLReadable, MLWritable):
    """Adds the lemma chain of a text column (and ``n_tokens``).

    Every row stays a row of its own, whatever its ids: the rows are written once with a
    number each, by which their tokens are put together again.  The lexicon is read from
    ``lexiconPath`` (Parquet with form, lemma, rank) when the chain runs.
    """

    stopWords = Param(Params._dummy(), "stopWords", "stop words dropped before lemmatising",
                      typeConverter=TypeConverters.toListString)
    alphabet = Param(Params._dummy(), "alphabet", "regex class body of the letters kept",
                     typeConverter=TypeConverters.toString)
    lexiconPath = Param(Params._dummy(), "lexiconPath", "Parquet lexicon (form, lemma, rank)",
                        typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCol="text", outputCol="lemmas", stopWords=None,
                 alphabet=DEFAULT_ALPHABET, lexiconPath=None):
        super().__init__()
        self._setDefault(inputCol="text", outputCol="lemmas", stopWords=[], alphabet=DEFAULT_ALPHABET)
        self._set(**self._input_kwargs)

    def write(self) -> LemmaChainWriter:
        return LemmaChainWriter(self)

    @classmethod
    def read(cls) -> LemmaChainReader:
        return LemmaChainReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        lexicon = dataset.sparkSession.read.parquet(self.getOrDefault(self.lexiconPath))
        rows = materialize(dataset.withColumn("_row", F.monotonically_increasing_id()), "numbered-texts")
        return with_lemmas(rows, self.getInputCol(), "_row", self.getOrDefault(self.stopWords), lexicon,
                           self.getOrDefault(self.alphabet), self.getOutputCol()).drop("_row")


def feature_stages(num_features: int = NUM_FEATURES):
    return [HashingTF(inputCol="lemmas", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="features")]


def classifier_pipeline(reg_param: float = REG_PARAM, max_iter: int = MAX_ITER,
                        num_features: int = NUM_FEATURES, tol: float = TOL) -> Pipeline:
    """TF-IDF, label numbering and L2 logistic regression, fitted on lemma lists."""
    return Pipeline(stages=[
        *feature_stages(num_features),
        StringIndexer(inputCol="label", outputCol="indexedLabel"),
        LogisticRegression(featuresCol="features", labelCol="indexedLabel",
                           regParam=reg_param, elasticNetParam=0.0, maxIter=max_iter,
                           tol=tol, standardization=True, fitIntercept=True),
    ])


@dataclass
class NegativityModel:
    """A fitted pipeline plus the position of the negative class in its output."""

    pipeline: PipelineModel

    @property
    def chain(self) -> LemmaChain:
        return self.pipeline.stages[0]

    def stage(self, cls):
        return next(s for s in self.pipeline.stages if isinstance(s, cls))

    @property
    def labels(self) -> list[str]:
        return list(self.stage(StringIndexerModel).labelsArray[0])

    @property
    def negative_index(self) -> int:
        labels = self.labels
        if NEGATIVE_LABEL not in labels or len(labels) < 2:
            raise ValueError(f"the model was trained without both classes: {labels}")
        return labels.index(NEGATIVE_LABEL)

    @property
    def idf_model(self) -> IDFModel:
        return self.stage(IDFModel)

    @property
    def classifier(self) -> LogisticRegressionModel:
        return self.stage(LogisticRegressionModel)

    def negative_proba(self, predictions: DataFrame, out_col: str = "negative_proba") -> DataFrame:
        p = vector_to_array("probability")[self.negative_index]
        return predictions.withColumn(out_col, p)

    def score_text(self, df: DataFrame, out_col: str = "negative_proba") -> DataFrame:
        """Score raw text (column as set on the chain) with training idf."""
        return self.negative_proba(self.pipeline.transform(df), out_col)

    def score_lemmas(self, df: DataFrame, out_col: str = "negative_proba") -> DataFrame:
        """Score rows that already carry a ``lemmas`` column (training idf)."""
        out = df
        for s in self.pipeline.stages[1:]:
            out = s.transform(out)
        return self.negative_proba(out, out_col)

    def score_lemmas_batch_idf(self, df: DataFrame, out_col: str = "negative_proba") -> DataFrame:
        """Score with idf refitted on ``df`` itself; weights stay the model's."""
        tf = self.stage(HashingTF).transform(df)
        batch_idf = IDF(inputCol="tf", outputCol="features").fit(tf)
        return self.negative_proba(self.classifier.transform(batch_idf.transform(tf)), out_col)

    def bucket_model(self, tag: str) -> BucketModel:
        """The same model as idf and weight per bucket, the weights pointing to the negative class."""
        sign = 1.0 if self.negative_index == 1 else -1.0
        weights = (self.classifier.coefficients.toArray() * sign).tolist()
        return BucketModel(tag, float(self.classifier.intercept) * sign,
                           tuple(self.idf_model.idf.toArray().tolist()), tuple(weights))

    def save(self, path: str) -> None:
        """Write the model with its lexicon to a folder, replacing what is there."""
        if os.path.join(self.chain.getOrDefault("lexiconPath"), "").startswith(os.path.join(path, "")):
            raise ValueError(f"the model reads its lexicon from {path} and can't be saved over it")
        self.pipeline.write().overwrite().save(path)

    @staticmethod
    def load(path: str) -> "NegativityModel":
        return NegativityModel(PipelineModel.load(path))


def fit_negativity_model(prepared_train: DataFrame, chain: LemmaChain,
                         reg_param: float = REG_PARAM, max_iter: int = MAX_ITER,
                         num_features: int = NUM_FEATURES) -> NegativityModel:
    """Fit on training rows that carry ``lemmas`` and ``label``; both labels needed."""
    fitted = classifier_pipeline(reg_param, max_iter, num_features).fit(prepared_train)
    model = NegativityModel(PipelineModel(stages=[chain, *fitted.stages]))
    model.negative_index  # fails early when a class is missing
    return model


def coefficient_rows(model: NegativityModel) -> list[tuple[int, float]]:
    """(bucket, coefficient) for every bucket, and (-1, intercept)."""
    lr = model.classifier
    coefs = lr.coefficients.toArray().tolist()
    return [(b, float(c)) for b, c in enumerate(coefs)] + [(-1, float(lr.intercept))]

