"""Term-frequency vectors and their string representations.

Sparse vector arguments are evaluated several times, so pass a column, not an expensive expression.
"""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Vector format in stored documents: decimal numbers separated by a comma and a space.
VECTOR_SEPARATOR = ", "
NUMBER_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?+(?:E-?[0-9]++)?+"

_SPARSE_VECTOR_TYPE = 0


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse ML vector from ascending ``indices`` and their ``values``.

    Parsing JSON is the only way to create a sparse vector without leaving the JVM.
    """
    fields = F.struct(
        F.lit(_SPARSE_VECTOR_TYPE).alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return F.from_json(F.to_json(F.struct(fields.alias("vector"))), schema)["vector"]


def entries(vector: Column) -> Column:
    """Return the non-zero entries of a sparse vector as an array of ``(term_index, tf)``."""
    fields = F.unwrap_udt(vector)
    return F.arrays_zip(
        fields["indices"].alias("term_index"), fields["values"].alias("tf")
    )


def format_sparse(vector: Column) -> Column:
    """Format the non-zero counts of a sparse vector, as in ``3:1 17:2``."""
    pairs = F.transform(
        entries(vector),
        lambda entry: F.concat_ws(":", entry["term_index"], entry["tf"].cast("bigint")),
    )
    return F.array_join(pairs, " ")


def format_dense(
    vector: Column, separator: str = VECTOR_SEPARATOR, quote: str = ""
) -> Column:
    """Format all counts of a sparse vector, including zeros, as in ``2.0, 0.0``.

    Runs of zeros are written with ``repeat``, so only non-zero counts are ever formatted.
    """
    fields = F.unwrap_udt(vector)
    indices = fields["indices"]
    prefix, suffix = separator + quote, ".0" + quote

    def format_zeros_before(index: Column, position: Column) -> Column:
        previous_index = F.coalesce(F.get(indices, position - 1), F.lit(-1))
        return F.repeat(F.lit(f"{prefix}0{suffix}"), index - previous_index - 1)

    def format_segment(index: Column, position: Column) -> Column:
        count = fields["values"][position].cast("bigint").cast("string")
        return F.concat(
            format_zeros_before(index, position), F.lit(prefix), count, F.lit(suffix)
        )

    formatted = F.concat(
        F.concat_ws("", F.transform(indices, format_segment)),
        format_zeros_before(fields["size"], F.size(indices)),
    )
    return F.substr(formatted, F.lit(len(separator) + 1))


def is_valid_vector(text: Column) -> Column:
    """Return whether ``text`` is one or more plain numbers joined by ``VECTOR_SEPARATOR``."""
    pattern = rf"\A{NUMBER_PATTERN}(?:{VECTOR_SEPARATOR}{NUMBER_PATTERN})*+\z"
    return text.isNotNull() & text.rlike(pattern)


def vector_length(text: Column) -> Column:
    """Return the number of elements in a valid vector string."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(","))) + 1


def parse_vector(text: Column) -> Column:
    """Parse a valid vector string into an array of doubles."""
    return F.split(text, VECTOR_SEPARATOR).cast("array<double>")


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(values: Column, weights: Column) -> Column:
    """Return the dot product of two arrays of equal length."""
    return array_sum(F.zip_with(values, weights, lambda value, weight: value * weight))
