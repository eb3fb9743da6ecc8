"""Look up the tokens of each row in a word table that may be too large to broadcast.

A few words account for most tokens in any text. The most frequent words that fit in worker memory
are broadcast and counted map-side. Only the remaining tokens are joined on word, and only rows
containing such tokens are shuffled to join with their matches. These joins have no hot keys, since
any word shared by many rows is frequent and therefore broadcast.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.operators.lookup import (
    MAX_BROADCAST_BYTES,
    estimate_worker_bytes,
    entry_bytes,
)
from hamsift.operators.ordering import with_running_totals
from hamsift.operators.word_counts import count_words
from hamsift.runtime import checkpoint

_VALUE_BYTES = 8
_UNMATCHED_COLUMN = "_rest"
_MATCHES_COLUMN = "_matches"


class WordTable:
    """A lookup table with one row per ``word`` and the non-null numeric columns ``values``."""

    def __init__(
        self,
        table: DataFrame,
        values: Sequence[str],
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        self._table = table
        self._values = list(values)
        self._max_bytes = max_broadcast_bytes
        self._value_bytes = _VALUE_BYTES * len(values)
        self._whole = (
            self._broadcast(table, is_complete=True) if self._fits(table) else None
        )

    def match(
        self,
        df: DataFrame,
        tokens: Column,
        output_col: str,
        frequency: Column | None = None,
        in_order: bool = False,
    ) -> DataFrame:
        """Add ``output_col``, an array of the values and ``tf`` of each known word in ``tokens``.

        Entries are sorted by ascending values. With ``in_order``, each known token instead gets its
        own entry with its ``position`` and values. Null tokens yield an empty array. If the table
        is too large to broadcast, word frequencies are first computed from ``df``, unless
        ``frequency`` derives them from the table's columns. In that case ``df`` is not persisted
        and is scanned up to four times, so it must not change between scans. The result does not
        depend on how much of the table is broadcast.
        """
        dtypes = dict(self._table.select(self._values).dtypes)
        fields = (
            {"position": "int", **dtypes} if in_order else {**dtypes, "tf": "double"}
        )
        frequent_words, rare_words = self._split(df, tokens, frequency)
        lookup_result = _lookup_broadcast_words(frequent_words, tokens, fields)
        if rare_words is None:
            return df.withColumn(output_col, lookup_result["found"])

        # explode() blocks pushdown of the filters below, which would run the lookup twice per row.
        lookup_df = df.withColumn(output_col, F.explode(F.array(lookup_result)))
        matched = F.col(output_col)["found"]
        unmatched = F.col(output_col)["rest"]
        join_key = F.unhex(F.sha2(F.to_json(F.sort_array(unmatched)), 256))
        pending_df = lookup_df.where(F.size(unmatched) > 0).withColumn(
            _UNMATCHED_COLUMN, join_key
        )
        rare_matches = (
            pending_df.select(_UNMATCHED_COLUMN, F.inline(unmatched))
            .join(rare_words, "word")
            .distinct()
            .groupBy(_UNMATCHED_COLUMN)
            .agg(F.collect_list(F.struct(*fields)).alias(_MATCHES_COLUMN))
        )
        merged = F.sort_array(
            F.concat(output_col, F.coalesce(_MATCHES_COLUMN, F.array()))
        )
        joined_df = pending_df.withColumn(output_col, matched).join(
            rare_matches, _UNMATCHED_COLUMN, "left"
        )
        resolved_df = lookup_df.where(F.size(unmatched) == 0).withColumn(
            output_col, matched
        )
        return resolved_df.unionByName(
            joined_df.withColumn(output_col, merged).drop(
                _UNMATCHED_COLUMN, _MATCHES_COLUMN
            )
        )

    def _split(
        self, df: DataFrame, tokens: Column, frequency: Column | None
    ) -> tuple[Broadcast, DataFrame | None]:
        """Return a broadcast of the most frequent words in ``df`` and any remaining table rows."""
        if self._whole:
            return self._whole, None
        if frequency is None:
            # Keep out-of-vocabulary words so that the frequent ones also avoid the shuffle.
            counts = count_words(df.select(tokens.alias("tokens")))
            table = self._table.select("word", *self._values)
            word_freqs = checkpoint(counts.join(table, "word", "left"))
            if self._fits(known_words := word_freqs.dropna()):
                return self._broadcast(known_words, is_complete=True), None
        else:
            word_freqs = self._table.select(
                "word", *self._values, frequency.alias("freq")
            )
        sized = word_freqs.withColumns(
            {"rarity": -F.col("freq"), "size": entry_bytes(self._value_bytes)}
        )
        ranked = checkpoint(with_running_totals(sized, ["rarity", "word"], ["size"]))
        is_frequent = F.col("running_size") <= self._max_bytes
        rare_words = ranked.where(~is_frequent).select("word", *self._values).dropna()
        return self._broadcast(ranked.where(is_frequent), is_complete=False), rare_words

    def _fits(self, words: DataFrame) -> bool:
        return estimate_worker_bytes(words, self._value_bytes) <= self._max_bytes

    def _broadcast(self, words: DataFrame, is_complete: bool) -> Broadcast:
        """Broadcast ``words`` sorted by ascending values, with out-of-vocabulary words last.

        If ``is_complete``, any word missing from the broadcast is out of vocabulary.
        """
        sort_keys = [(name, "ascending") for name in self._values]
        table = words.select("word", *self._values).toArrow().sort_by(sort_keys)
        word_index = pd.Index(table["word"].to_numpy(), dtype=object)
        values = {name: table[name].drop_null().to_numpy() for name in self._values}
        return words.sparkSession.sparkContext.broadcast(
            (word_index, values, is_complete)
        )


def _lookup_broadcast_words(
    broadcast: Broadcast, tokens: Column, fields: Mapping[str, str]
) -> Column:
    """Return a struct of broadcast matches (``found``) and words that need a join (``rest``)."""
    token_field = "tf" if "tf" in fields else "position"
    entry_schema = ", ".join(f"{name}: {dtype}" for name, dtype in fields.items())
    token_schema = f"word: string, {token_field}: {fields[token_field]}"

    @F.arrow_udf(
        f"found array<struct<{entry_schema}>>, rest array<struct<{token_schema}>>"
    )
    def lookup_tokens(token_lists: pa.Array) -> pa.Array:
        word_index, values, is_complete = broadcast.value
        encoded = token_lists.flatten().dictionary_encode("encode")
        word_ids = word_index.get_indexer(
            encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        word_ids = np.where(
            word_ids < 0, len(word_index) + np.arange(len(word_ids)), word_ids
        )[encoded.indices]
        row_ids = token_lists.value_parent_indices().to_numpy()
        if token_field == "tf":
            packed_keys, counts = np.unique(
                row_ids << 32 | word_ids, return_counts=True
            )
            row_ids, word_ids, token_values = (
                packed_keys >> 32,
                packed_keys & 0xFFFFFFFF,
                counts.astype(float),
            )
        else:
            token_values = (
                np.arange(len(row_ids)) - np.searchsorted(row_ids, row_ids)
            ).astype(np.int32)

        def group_by_row(
            mask: np.ndarray, columns: dict, field_names: list[str]
        ) -> pa.ListArray:
            offsets = np.searchsorted(row_ids[mask], np.arange(len(token_lists) + 1))
            batch = pa.record_batch(columns | {token_field: token_values[mask]}).select(
                field_names
            )
            return pa.ListArray.from_arrays(
                offsets.astype(np.int32), batch.to_struct_array()
            )

        is_known = word_ids < min(map(len, values.values()))
        needs_join = (word_ids >= len(word_index)) & (not is_complete)
        matched = {name: column[word_ids[is_known]] for name, column in values.items()}
        unmatched = {
            "word": encoded.dictionary.take(word_ids[needs_join] - len(word_index))
        }
        arrays = group_by_row(is_known, matched, list(fields)), group_by_row(
            needs_join, unmatched, ["word", token_field]
        )
        return pa.StructArray.from_arrays(arrays, ["found", "rest"])

    return lookup_tokens(tokens)
