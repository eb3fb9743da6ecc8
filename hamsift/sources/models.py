"""A two-table representation of linear spam models, shared by supplied and trained models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsift.runtime import create_local_df
from hamsift.sources.store import TableStore, Table
from hamsift.sources.tables import SCHEMAS, read_table

STANDARD_MODEL = "standard"
# Sentinel word for the intercept. Cleaning removes parentheses, so no token can collide with it.
INTERCEPT_WORD = "(intercept)"

MODELS = Table("supplied_models", SCHEMAS["supplied_models"])
WEIGHTS = Table("model_weights", SCHEMAS["model_weights"])


@dataclass(frozen=True)
class LinearModels:
    """A set of named models.

    ``models`` has one row per model: ``model_name``, ``intercept``, ``active_from`` and optional
    positional ``vector_weights``. ``weights`` has at most one ``weight`` per ``model_name`` and
    ``word``.
    """

    models: DataFrame
    weights: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> "LinearModels":
        """Read models from the Parquet tables in ``tables_dir``."""
        return cls(
            read_table(spark, tables_dir, MODELS.name),
            read_table(spark, tables_dir, WEIGHTS.name),
        )

    @classmethod
    def from_word_weights(
        cls, name: str, intercept: float, weights: DataFrame
    ) -> "LinearModels":
        """Create a single model from a DataFrame of ``word`` and ``weight``."""
        return cls(
            create_local_df(
                weights.sparkSession, [(name, intercept, None, None)], MODELS.schema
            ),
            weights.select(F.lit(name).alias("model_name"), "word", "weight"),
        )

    @classmethod
    def from_vector_weights(
        cls, spark: SparkSession, name: str, intercept: float, weights: list[float]
    ) -> "LinearModels":
        """Create a single model with positional weights only."""
        return cls(
            create_local_df(spark, [(name, intercept, None, weights)], MODELS.schema),
            create_local_df(spark, [], WEIGHTS.schema),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModels":
        """Load the latest models saved at ``path``, falling back to plain Parquet tables there."""
        store = TableStore(spark, path)
        if not store.version:
            return cls.from_tables(spark, path)
        return cls(store.read(MODELS), store.read(WEIGHTS))

    def save(self, path: str) -> None:
        """Commit both tables atomically so that readers never load a partial model."""
        TableStore(self.models.sparkSession, path).replace(
            {MODELS: self.models, WEIGHTS: self.weights}
        )

    def only(self, name: str) -> "LinearModels":
        condition = F.col("model_name") == name
        return LinearModels(
            self.models.filter(condition), self.weights.filter(condition)
        )

    def without(self, name: str) -> "LinearModels":
        condition = F.col("model_name") != name
        return LinearModels(
            self.models.filter(condition), self.weights.filter(condition)
        )

    def renamed(self, name: str) -> "LinearModels":
        """Return a copy renamed to ``name``. Assumes the set holds a single model."""
        name_override = {"model_name": F.lit(name)}
        return LinearModels(
            self.models.withColumns(name_override),
            self.weights.withColumns(name_override),
        )

    def union(self, other: "LinearModels") -> "LinearModels":
        """Return the union of both sets. Model names must not overlap."""
        return LinearModels(
            self.models.unionByName(other.models),
            self.weights.unionByName(other.weights),
        )
