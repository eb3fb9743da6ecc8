"""Build vocabularies that map words to indices, and use them to create term-frequency vectors."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from hamsift.errors import EmptyVocabularyError, InputError
from hamsift.functions.cleaning import clean_text
from hamsift.functions.vectors import sparse_vector
from hamsift.operators.lookup import MAX_BROADCAST_BYTES
from hamsift.operators.ordering import with_position
from hamsift.operators.word_counts import MIN_COUNT, count_frequent_words
from hamsift.operators.word_table import WordTable
from hamsift.runtime import cached, checkpoint, collect_if_small, create_local_df

MAX_BROADCAST_WORDS = 200_000


@dataclass(frozen=True)
class Vocabulary:
    """Distinct lowercase words, indexed from 0 in code-point order.

    ``terms`` has ``word`` and ``term_index`` columns, plus ``freq`` if built from a corpus.
    ``words`` is the collected word list, or None if it is too large for MLlib's vectorizer.
    """

    terms: DataFrame
    size: int
    words: list[str] | None
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES

    @classmethod
    def from_corpus(
        cls,
        tokenized: DataFrame,
        min_count: int = MIN_COUNT,
        max_broadcast_words: int = MAX_BROADCAST_WORDS,
        copies: str | None = None,
    ) -> "Vocabulary":
        """Build a vocabulary of the words that occur at least ``min_count`` times in ``tokens``."""
        frequent_words = checkpoint(count_frequent_words(tokenized, min_count, copies))
        return cls._number(frequent_words, max_broadcast_words)

    @classmethod
    def from_words(
        cls, words: DataFrame, max_broadcast_words: int = MAX_BROADCAST_WORDS
    ) -> "Vocabulary":
        """Build a vocabulary from a ``word`` column, lowercased and without duplicates or nulls."""
        return cls._number(
            _distinct_lowercase_words(words.select("word")), max_broadcast_words
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        return cls.from_words(spark.read.schema("word string").parquet(path))

    @classmethod
    def _number(cls, words: DataFrame, max_broadcast_words: int) -> "Vocabulary":
        rows = collect_if_small(words, max_broadcast_words)
        if rows is None:
            terms = checkpoint(with_position(words, "word", "term_index"))
            return cls(terms, terms.count(), None)
        rows.sort(key=lambda row: row.word)
        terms = create_local_df(
            words.sparkSession,
            [(*row, index) for index, row in enumerate(rows)],
            StructType([*words.schema, StructField("term_index", IntegerType())]),
        )
        return cls(terms, len(rows), [row.word for row in rows])

    def save(self, path: str) -> None:
        self.terms.write.parquet(path)

    def require_words(self) -> None:
        if not self.size:
            raise EmptyVocabularyError(
                "The word list is empty, so no vectors can be built. "
                "Supply a list with words, or lower the minimum count."
            )

    def vectorize(
        self,
        df: DataFrame,
        tokens: Column,
        output_col: str = "features",
        own_corpus: bool = False,
    ) -> DataFrame:
        """Add a sparse ML vector of term frequencies for the lowercase ``tokens``.

        Out-of-vocabulary words are ignored and null tokens give the zero vector. A vocabulary
        within ``max_broadcast_bytes`` is broadcast to avoid a shuffle; otherwise only its frequent
        words are broadcast (see ``WordTable``). Set ``own_corpus`` if the vocabulary was built
        from the same tokens, to reuse its counts when selecting the frequent words.
        """
        self.require_words()
        if self.words is not None:
            vectorizer = _build_count_vectorizer(df.sparkSession, self.words)
            vectorizer.setInputCol("_tokens").setOutputCol(output_col)
            tokenized = df.withColumn("_tokens", F.coalesce(tokens, F.array()))
            return vectorizer.transform(tokenized).drop("_tokens")
        matched = self._positions.match(
            df, tokens, output_col, F.col("freq") if own_corpus else None
        )
        vector = sparse_vector(
            self.size, F.col(output_col)["term_index"], F.col(output_col)["tf"]
        )
        return matched.withColumn(output_col, vector)

    @cached_property
    def _positions(self) -> WordTable:
        return WordTable(self.terms, ["term_index"], self.max_broadcast_bytes)

    def vectorize_any_case(
        self, df: DataFrame, tokens: Column, output_col: str = "features"
    ) -> DataFrame:
        """Lowercase the tokens, then apply ``vectorize``."""
        return self.vectorize(
            df, F.transform(tokens, lambda token: F.lower(token)), output_col
        )

    def name_weights(self, weights: Sequence[float]) -> DataFrame:
        """Map weights to words by index, returning ``word``, ``term_index`` and ``weight``."""
        if len(weights) != self.size:
            raise InputError(
                f"{len(weights)} weights do not fit a list of {self.size} words."
            )
        indexed_weights = pa.table(
            {
                "term_index": np.arange(self.size, dtype=np.int32),
                "weight": pa.array(weights, pa.float64()),
            }
        )
        word_weights = self.terms.join(
            self.terms.sparkSession.createDataFrame(indexed_weights), "term_index"
        )
        return word_weights.select("word", "term_index", "weight")


@contextmanager
def tokenized_once(messages: DataFrame) -> Iterator[DataFrame]:
    """Replace ``sms_text`` with ``tokens`` for jobs that first count words and then vectorize.

    The cleaned text is cached rather than its tokens, which take three times the space.
    """
    cleaned = messages.withColumn("tokens", clean_text(F.col("sms_text"))).drop(
        "sms_text"
    )
    with cached(cleaned):
        yield cleaned.withColumn("tokens", F.split("tokens", " "))


def index_word_lists(word_lists: DataFrame) -> DataFrame:
    """Build a vocabulary per word list, returning ``list_name``, ``word`` and ``term_index``."""
    words = _distinct_lowercase_words(word_lists.select("list_name", "word"))
    return with_position(words, "word", "term_index", group_by=["list_name"])


def empty_word_lists(word_lists: DataFrame) -> DataFrame:
    """Return the ``list_name`` of each list that has no words and so cannot be a vocabulary."""
    sizes = word_lists.groupBy("list_name").agg(F.count("word").alias("n_words"))
    return sizes.filter(F.col("n_words") == 0).select("list_name")


def _build_count_vectorizer(
    spark: SparkSession, words: Sequence[str]
) -> CountVectorizerModel:
    """Build a ``CountVectorizerModel``, sending the words to the JVM as a single string.

    This avoids the two Py4J calls per word that ``from_vocabulary`` makes.
    """
    separator = uuid.uuid4().hex
    pattern = getattr(spark._jvm, "java.util.regex.Pattern").compile(separator)
    model_class = getattr(
        spark._jvm, "org.apache.spark.ml.feature.CountVectorizerModel"
    )
    model = model_class(pattern.split(separator.join(words), -1))
    return CountVectorizerModel(model)


def _distinct_lowercase_words(words: DataFrame) -> DataFrame:
    return (
        words.filter(F.col("word").isNotNull())
        .withColumn("word", F.lower("word"))
        .distinct()
    )
