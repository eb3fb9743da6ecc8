"""Convert raw documents to token ids: filter toxicity, deduplicate, mix sources, and tokenize.

Each stage consumes the full output of the previous one. Its result is written as Parquet under
``spark.checkpoint.dir``, so executor loss never triggers recomputation of an earlier stage.

Every stage reads full texts, treats null text as empty, and returns empty output for empty input.
All but the last preserve every column, regardless of name. Exact deduplication also collapses
duplicate rows and drops rows with a null id. If different texts share an id, near deduplication
keeps at most the first in byte order. Mixing treats a null source as a separate source, and never
samples a document without words.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from hamsift.llm.exact_duplicates import drop_exact_duplicates
from hamsift.llm.frames import stored, with_stored_position
from hamsift.llm.near_duplicates import drop_near_duplicates
from hamsift.llm.queries import compute_piece_digests, build_standard_mix
from hamsift.llm.tables import read_table, read_training_labels
from hamsift.llm.toxicity import drop_toxic, train_toxicity_model
from hamsift.runtime import spread


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on ``labels`` and drop the documents it flags."""
    model = train_toxicity_model(docs, read_training_labels(spark, sf_dir, "toxic"))
    return drop_toxic(spread(docs), model)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample, repeat and order documents according to the standard mix."""
    return build_standard_mix(docs).arrange(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece ids, their count, and digests of the ids and their text.

    ``position`` is the row's zero-based index in the mix. In that order, every prefix of the result
    has the target source proportions.
    """
    indexed_docs = with_stored_position(docs.select("doc_id", "text"), "position")
    return compute_piece_digests(spread(indexed_docs), "position")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_to_targets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir`` and return the final result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--tables", required=True, help="holds documents and labels as Parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the token ids"
    )
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
