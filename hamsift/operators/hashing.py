"""A classifier on hashed unigrams and bigrams, with a model size independent of the vocabulary."""

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamsift.functions.cleaning import tokenize
from hamsift.functions.labels import SPAM
from hamsift.operators.training import fit_pipeline_stage, merge_duplicate_examples

N_SLOTS = 2**18


class TermExtractor(
    Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Pipeline stage that extracts unigrams and bigrams from raw text."""

    def __init__(self, input_column: str = "sms_text", output_column: str = "terms"):
        super().__init__()
        self._set(inputCol=input_column, outputCol=output_column)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        output_column = self.getOutputCol()
        tokens = F.coalesce(tokenize(F.col(self.getInputCol())), F.array())
        bigrams = F.transform(
            output_column,
            lambda token, i: F.concat(token, F.lit(" "), F.get(output_column, i + 1)),
        )
        terms = F.concat(output_column, F.array_compact(bigrams))
        return dataset.withColumn(output_column, tokens).withColumn(
            output_column, terms
        )


def fit_hashed_classifier(
    messages: DataFrame, n_slots: int = N_SLOTS, penalty: float = 0.01
) -> PipelineModel:
    """Fit a pipeline on ``sms_text`` and ``target`` that scores raw text without a vocabulary."""
    stages = [
        TermExtractor(),
        HashingTF(numFeatures=n_slots, inputCol="terms", outputCol="features"),
    ]
    examples = merge_duplicate_examples(PipelineModel(stages).transform(messages))
    return PipelineModel([*stages, fit_pipeline_stage(examples, n_slots, penalty)])


def score_hashed(model: PipelineModel, messages: DataFrame) -> DataFrame:
    """Score ``sms_text`` with a fitted or loaded model and add a ``margin`` column."""
    margin = vector_to_array(F.col("rawPrediction"))[SPAM]
    return model.transform(messages).select(*messages.columns, margin.alias("margin"))
